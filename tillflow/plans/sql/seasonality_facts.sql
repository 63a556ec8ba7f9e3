SELECT CAST((SELECT min(year) FROM ym) AS INT) AS first_year, CAST((SELECT max(year) FROM ym) AS INT) AS last_year,
       CAST((SELECT count(DISTINCT year) FROM ym) AS BIGINT) AS years,
       CAST(arg_min(month, (-orders, month)) AS INT) AS peak_month, CAST(max(orders) AS BIGINT) AS peak_orders,
       CAST(arg_min(month, (orders, month)) AS INT) AS low_month, CAST(min(orders) AS BIGINT) AS low_orders
FROM (SELECT month, sum(orders) AS orders FROM ym GROUP BY month)
HAVING (SELECT count(*) FROM ym) > 0
