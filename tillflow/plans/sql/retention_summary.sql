SELECT CAST(r AS BIGINT) AS raw_rows, CAST(c AS BIGINT) AS clean_rows, CAST(r - c AS BIGINT) AS rows_removed,
       10 AS raw_columns, 9 AS clean_columns, -1 AS columns_change,
       CAST(CASE WHEN r = 0 THEN 0 ELSE c / r END AS DOUBLE) AS retention
FROM (SELECT (SELECT count(*) FROM invoice_lines) AS r, (SELECT count(*) FROM clean) AS c)
