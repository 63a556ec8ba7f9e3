-- The ten codes with most sales in each segment.
SELECT sold.Label, CAST(row_number() OVER (PARTITION BY sold.Label ORDER BY exact DESC, StockCode) AS INT) AS rank,
       StockCode, name.label AS product, CAST(exact AS DOUBLE) AS sales, units, buyers
FROM (SELECT Label, StockCode, sum(CAST(TotalPrice AS DECIMAL(27, 6))) AS exact, CAST(sum(Quantity) AS BIGINT) AS units,
             count(DISTINCT CustomerID) AS buyers
      FROM clean JOIN segments USING (CustomerID) WHERE StockCode IS NOT NULL GROUP BY 1, 2) AS sold
JOIN labels AS name USING (StockCode)
QUALIFY rank <= 10
