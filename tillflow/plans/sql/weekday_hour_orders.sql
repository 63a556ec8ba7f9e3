-- Weekday 0 is Monday.
SELECT CAST(w AS INT) AS weekday, CAST(h AS INT) AS hour, CAST(count(DISTINCT c.InvoiceNo) AS BIGINT) AS orders
FROM range(7) t1(w) CROSS JOIN range(24) t2(h)
LEFT JOIN clean c ON (isodow(c.InvoiceDate) - 1) = w AND hour(c.InvoiceDate) = h
GROUP BY 1, 2
