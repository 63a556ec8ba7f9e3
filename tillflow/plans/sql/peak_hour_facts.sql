SELECT CAST(arg_min(weekday, (-orders, weekday, hour)) AS INT) AS peak_weekday,
       CAST(arg_min(hour, (-orders, weekday, hour)) AS INT) AS peak_hour,
       CAST(max(orders) AS BIGINT) AS peak_orders,
       CAST(count(*) FILTER (WHERE orders > 0) AS BIGINT) AS active_cells,
       count(*) FILTER (WHERE orders > 0) <= 1 AS single_cell
FROM cells
