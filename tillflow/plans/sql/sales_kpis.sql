SELECT CAST(coalesce(sum(TotalPrice), 0) AS DOUBLE) AS total_sales,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS orders,
       CAST(count(DISTINCT strftime(InvoiceDate, '%Y-%m')) AS BIGINT) AS months,
       CAST(count(DISTINCT CASE WHEN InvoiceNo IS NOT NULL THEN (isodow(InvoiceDate) - 1) * 24 + hour(InvoiceDate) END) AS BIGINT) AS active_cells
FROM clean WHERE InvoiceDate IS NOT NULL
