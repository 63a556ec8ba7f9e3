SELECT CAST(row_number() OVER (ORDER BY value) AS INT) AS position, value
FROM (SELECT DISTINCT Country AS value FROM invoice_lines WHERE Country IS NOT NULL)
QUALIFY position <= 300
