SELECT strftime(InvoiceDate, '%Y-%m') AS month, CAST(coalesce(sum(TotalPrice), 0) AS DOUBLE) AS sales
FROM clean WHERE InvoiceDate IS NOT NULL GROUP BY 1
