SELECT CAST(row_number() OVER (ORDER BY units DESC, StockCode) AS INT) AS rank, StockCode, units
FROM (SELECT StockCode, CAST(sum(Quantity) AS BIGINT) AS units FROM clean
      WHERE StockCode IS NOT NULL GROUP BY StockCode)
QUALIFY rank <= 10
