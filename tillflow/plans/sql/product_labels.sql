-- Most frequent trimmed non-blank description per code, smallest on a tie.
SELECT c.StockCode, coalesce(l.label, c.StockCode) AS label
FROM (SELECT DISTINCT StockCode FROM clean WHERE StockCode IS NOT NULL) c
LEFT JOIN (
  SELECT StockCode, label FROM (
    SELECT StockCode, trim(Description, E' \t\n\r\x0b\x0c 　') AS label, count(*) AS n
    FROM clean WHERE StockCode IS NOT NULL
    GROUP BY 1, 2)
  WHERE label IS NOT NULL AND label <> ''
  QUALIFY row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, label) = 1
) l USING (StockCode)
