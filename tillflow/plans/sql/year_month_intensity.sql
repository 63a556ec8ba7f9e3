SELECT year, month, orders,
       CAST(orders / greatest(max(orders) OVER (PARTITION BY year), 1) AS DOUBLE) AS intensity
FROM ym
