SELECT CAST(count(*) FILTER (WHERE customers > 0) AS INT) AS non_empty_segments,
       CAST(coalesce(sum(customers) FILTER (WHERE rfm_code IN ('111', '011', '101', '001')) * 100.0 / nullif(sum(customers), 0), 0) AS DOUBLE) AS key_share_pct,
       CASE WHEN sum(customers) > 0 THEN arg_min(Label, (-customers, display_order)) END AS largest_label,
       CAST(coalesce(max(customers) * 100.0 / nullif(sum(customers), 0), 0) AS DOUBLE) AS largest_share_pct,
       CAST(coalesce(sum(customers) FILTER (WHERE rfm_code IN ('001', '000')) * 100.0 / nullif(sum(customers), 0), 0) AS DOUBLE) AS risk_share_pct,
       CAST(coalesce(sum(customers) FILTER (WHERE rfm_code IN ('101', '100')) * 100.0 / nullif(sum(customers), 0), 0) AS DOUBLE) AS growth_share_pct
FROM summary
