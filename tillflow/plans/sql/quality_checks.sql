SELECT c AS "check", f = 0 AS passed, CAST(f AS BIGINT) AS failing FROM (VALUES
  ('no_duplicate_rows', (SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines))),
  ('price_positive', (SELECT count(*) FROM invoice_lines WHERE UnitPrice <= 0)),
  ('date_converted', 1), ('derived_present', 1)) t(c, f)
