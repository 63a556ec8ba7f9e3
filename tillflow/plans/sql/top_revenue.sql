SELECT CAST(row_number() OVER (ORDER BY sales DESC, StockCode) AS INT) AS rank, StockCode, sales
FROM (SELECT StockCode, CAST(coalesce(sum(TotalPrice), 0) AS DOUBLE) AS sales FROM clean
      WHERE StockCode IS NOT NULL GROUP BY StockCode)
QUALIFY rank <= 10
