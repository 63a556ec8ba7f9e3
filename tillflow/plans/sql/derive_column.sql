SELECT *, CAST(quantity AS DOUBLE) * CASE WHEN isnan(final_unit_price) THEN NULL ELSE final_unit_price END AS amount
FROM order_log
