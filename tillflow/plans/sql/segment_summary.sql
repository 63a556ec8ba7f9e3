-- Eight rows: customers, share of customers and mean spend per segment.
SELECT s.rfm_code, s.Label, s.display_order,
       CAST(count(g.CustomerID) AS BIGINT) AS customers,
       CAST(coalesce(count(g.CustomerID) * 100.0 / nullif((SELECT count(*) FROM segments), 0), 0) AS DOUBLE) AS share_pct,
       CAST(coalesce(avg(g.Monetary), 0) AS DOUBLE) AS avg_monetary
FROM (VALUES ('111', 'key_value', 1), ('011', 'key_retain', 2), ('101', 'key_develop', 3),
             ('001', 'key_winback', 4), ('110', 'general_value', 5), ('010', 'general_retain', 6),
             ('100', 'general_develop', 7), ('000', 'general_winback', 8)) s(rfm_code, Label, display_order)
LEFT JOIN segments g ON g.rfm_code = s.rfm_code
GROUP BY s.rfm_code, s.Label, s.display_order
