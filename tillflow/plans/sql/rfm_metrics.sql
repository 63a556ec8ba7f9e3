-- Per customer: whole days from the last purchase to the snapshot (latest date
-- over all clean rows plus one day), distinct invoices and total sales.
SELECT CustomerID,
       CAST(floor((epoch_us((SELECT max(InvoiceDate) FROM clean) + INTERVAL 1 DAY) - epoch_us(max(InvoiceDate))) / 86400000000) AS BIGINT) AS Recency,
       CAST(count(DISTINCT InvoiceNo) AS BIGINT) AS Frequency,
       CAST(coalesce(sum(TotalPrice), 0) AS DOUBLE) AS Monetary
FROM clean WHERE CustomerID IS NOT NULL GROUP BY CustomerID
