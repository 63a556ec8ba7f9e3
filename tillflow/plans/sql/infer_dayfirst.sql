-- Day/month vote over the raw date column of both merchants' tables.
SELECT source_table, CAST(a AS BIGINT) AS first_over_12, CAST(b AS BIGINT) AS second_over_12, a > b AS day_first
FROM (
  SELECT 'invoice_lines' AS source_table,
         count(*) FILTER (WHERE TRY_CAST(regexp_extract(trim(InvoiceDate), '^(\d{1,2})[/-](\d{1,2})[/-]\d{4}(\D|$)', 1) AS INT) > 12) AS a,
         count(*) FILTER (WHERE TRY_CAST(regexp_extract(trim(InvoiceDate), '^(\d{1,2})[/-](\d{1,2})[/-]\d{4}(\D|$)', 2) AS INT) > 12) AS b
  FROM invoice_lines
  UNION ALL
  SELECT 'merchant_export',
         count(*) FILTER (WHERE TRY_CAST(regexp_extract(trim(InvoiceDate), '^(\d{1,2})[/-](\d{1,2})[/-]\d{4}(\D|$)', 1) AS INT) > 12),
         count(*) FILTER (WHERE TRY_CAST(regexp_extract(trim(InvoiceDate), '^(\d{1,2})[/-](\d{1,2})[/-]\d{4}(\D|$)', 2) AS INT) > 12)
  FROM merchant_export)
