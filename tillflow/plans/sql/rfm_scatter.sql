SELECT CustomerID, Recency, Frequency, Label,
       CAST(8 + 20 * log10(greatest(Monetary, 0) + 1) AS DOUBLE) AS size
FROM segments
