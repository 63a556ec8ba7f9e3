SELECT CAST(quantile_cont(UnitPrice, 0.25) AS DOUBLE) AS p25, CAST(quantile_cont(UnitPrice, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(UnitPrice, 0.75) AS DOUBLE) AS p75
FROM clean WHERE UnitPrice > 0
