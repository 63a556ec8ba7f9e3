SELECT Country, strftime(InvoiceDate, '%Y-%m') AS month,
       CAST(coalesce(sum(TotalPrice), 0) AS DOUBLE) AS sales,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS orders
FROM clean WHERE InvoiceDate IS NOT NULL AND Country IS NOT NULL GROUP BY 1, 2
