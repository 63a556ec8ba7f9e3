SELECT min(month) AS first_month, max(month) AS last_month, CAST(count(*) AS BIGINT) AS months,
       arg_min(month, (-sales, month)) AS peak_month, max(sales) AS peak_sales,
       arg_min(month, (sales, month)) AS low_month, min(sales) AS low_sales,
       CASE WHEN arg_max(sales, month) > arg_min(sales, month) THEN 'up'
            WHEN arg_max(sales, month) < arg_min(sales, month) THEN 'down' ELSE 'flat' END AS trend
FROM monthly HAVING count(*) > 0
