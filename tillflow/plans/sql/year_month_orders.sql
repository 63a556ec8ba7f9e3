SELECT CAST(y.year AS INT) AS year, CAST(m AS INT) AS month,
       CAST(count(DISTINCT c.InvoiceNo) AS BIGINT) AS orders
FROM (SELECT DISTINCT year(InvoiceDate) AS year FROM clean WHERE InvoiceDate IS NOT NULL) y
CROSS JOIN range(1, 13) t(m)
LEFT JOIN clean c ON year(c.InvoiceDate) = y.year AND month(c.InvoiceDate) = m
GROUP BY 1, 2
