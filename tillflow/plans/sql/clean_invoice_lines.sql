-- The clean transaction view of invoice_lines, written for DuckDB as an
-- independent statement of the retail preset: distinct rows, key fields present,
-- cancellations and the lines they cancel removed, positive quantity and price,
-- dates parsed by the five date rules with the column's day/month vote.
dedup AS (
  SELECT DISTINCT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice,
         CustomerID, Country
  FROM invoice_lines
),
present AS (
  SELECT * FROM dedup
  WHERE CustomerID IS NOT NULL AND InvoiceNo IS NOT NULL AND InvoiceDate IS NOT NULL
    AND Quantity IS NOT NULL AND UnitPrice IS NOT NULL AND NOT isnan(UnitPrice)
),
cancel_keys AS (
  SELECT DISTINCT CustomerID AS c, StockCode AS s, UnitPrice AS p, -Quantity AS q
  FROM present WHERE starts_with(InvoiceNo, 'C')
),
uncancelled AS (
  SELECT * FROM present x
  WHERE NOT starts_with(x.InvoiceNo, 'C')
    AND NOT EXISTS (SELECT 1 FROM cancel_keys k
                    WHERE k.c = x.CustomerID AND k.s = x.StockCode
                      AND k.p = x.UnitPrice AND k.q = x.Quantity)
),
positive AS (
  SELECT *, regexp_replace(InvoiceDate, '^[\s]+|[\s]+$', '', 'g') AS t
  FROM uncancelled WHERE Quantity > 0 AND UnitPrice > 0
),
vote AS (
  SELECT count(*) FILTER (WHERE TRY_CAST(regexp_extract(t, '^(\d{1,2})[/-](\d{1,2})[/-]\d{4}(\D|$)', 1) AS INT) > 12)
       > count(*) FILTER (WHERE TRY_CAST(regexp_extract(t, '^(\d{1,2})[/-](\d{1,2})[/-]\d{4}(\D|$)', 2) AS INT) > 12)
         AS day_first
  FROM positive
),
shaped AS (
  SELECT p.*, v.day_first,
    regexp_full_match(t, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AS isnum,
    regexp_full_match(t, '\d{4}(\d{2}){0,5}') AND TRY_CAST(substr(t, 1, 4) AS INT) BETWEEN 1678 AND 2261 AS compact,
    TRY_CAST(t AS DOUBLE) AS d,
    regexp_full_match(t, '(\d{1,4})[-/.](\d{1,2})[-/.](\d{1,4})(?:[ T]+(\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?)?(\s+[AaPp][Mm])?') AS ok,
    regexp_extract(t, '^(\d{1,4})[-/.](\d{1,2})[-/.](\d{1,4})(?:[ T]+(\d{1,2}):(\d{2})(?::(\d{2})(?:[.,](\d{1,9}))?)?)?(\s+[AaPp][Mm])?$',
                   ['a', 'b', 'c', 'h', 'mi', 's', 'f', 'ap']) AS g
  FROM positive p, vote v
),
parts AS (
  SELECT *,
    TRY_CAST(g.a AS INT) AS pa, TRY_CAST(g.b AS INT) AS pb, TRY_CAST(g.c AS INT) AS pc,
    CASE WHEN upper(trim(g.ap)) = 'PM' AND TRY_CAST(g.h AS INT) BETWEEN 1 AND 11 THEN TRY_CAST(g.h AS INT) + 12
         WHEN upper(trim(g.ap)) = 'AM' AND TRY_CAST(g.h AS INT) = 12 THEN 0
         WHEN g.ap <> '' AND NOT TRY_CAST(g.h AS INT) BETWEEN 1 AND 12 THEN 99
         ELSE coalesce(TRY_CAST(g.h AS INT), 0) END AS hh,
    coalesce(TRY_CAST(g.mi AS INT), 0) AS mm, coalesce(TRY_CAST(g.s AS INT), 0) AS ss,
    coalesce(TRY_CAST(rpad(substr(g.f, 1, 6), 6, '0') AS INT), 0) AS us
  FROM shaped
),
parsed AS (
  SELECT *,
    CASE
      WHEN isnum THEN coalesce(
        CASE WHEN compact THEN CASE length(t)
          WHEN 4 THEN try_strptime(t, '%Y') WHEN 6 THEN try_strptime(t, '%Y%m')
          WHEN 8 THEN try_strptime(t, '%Y%m%d') WHEN 10 THEN try_strptime(t, '%Y%m%d%H')
          WHEN 12 THEN try_strptime(t, '%Y%m%d%H%M') WHEN 14 THEN try_strptime(t, '%Y%m%d%H%M%S') END END,
        CASE WHEN abs(d) >= 1e8 AND abs(d) < 1e11 THEN make_timestamp(CAST(floor(CAST(t AS DECIMAL(38, 9)) * 1000000) AS BIGINT))
             WHEN abs(d) >= 1e11 AND abs(d) < 1e14 THEN make_timestamp(CAST(floor(CAST(t AS DECIMAL(38, 9)) * 1000) AS BIGINT))
             WHEN abs(d) >= 1e14 AND abs(d) < 1e17 THEN make_timestamp(CAST(floor(CAST(t AS DECIMAL(38, 9))) AS BIGINT))
             WHEN abs(d) >= 1e17 AND abs(d) < 1e20 THEN make_timestamp(CAST(floor(d / 1000) AS BIGINT))
             WHEN d >= 0 AND d < 2958466 THEN make_timestamp(CAST(epoch_us(TIMESTAMP '1899-12-30') + floor(CAST(t AS DECIMAL(18, 9)) * 86400000000) AS BIGINT)) END)
      WHEN NOT ok THEN NULL
      WHEN length(g.a) = 4 THEN
        try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d', pa, pb, pc, hh, mm, ss), '%Y-%m-%d %H:%M:%S') + to_microseconds(us)
      WHEN length(g.c) = 4 AND length(g.a) <= 2 THEN coalesce(
        try_strptime(CASE WHEN day_first THEN printf('%04d-%02d-%02d %02d:%02d:%02d', pc, pb, pa, hh, mm, ss)
                          ELSE printf('%04d-%02d-%02d %02d:%02d:%02d', pc, pa, pb, hh, mm, ss) END, '%Y-%m-%d %H:%M:%S'),
        try_strptime(CASE WHEN day_first THEN printf('%04d-%02d-%02d %02d:%02d:%02d', pc, pa, pb, hh, mm, ss)
                          ELSE printf('%04d-%02d-%02d %02d:%02d:%02d', pc, pb, pa, hh, mm, ss) END, '%Y-%m-%d %H:%M:%S')
      ) + to_microseconds(us)
    END AS ts
  FROM parts
),
clean AS (
  SELECT InvoiceNo, StockCode, Description, Quantity, CAST(ts AS TIMESTAMP) AS InvoiceDate,
         UnitPrice, CustomerID, Country, CAST(Quantity AS DOUBLE) * UnitPrice AS TotalPrice
  FROM parsed
)
