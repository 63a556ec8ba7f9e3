SELECT CAST(count(DISTINCT CustomerID) AS BIGINT) AS customers,
       CAST(coalesce(sum(TotalPrice), 0) AS DOUBLE) AS total_sales
FROM clean
