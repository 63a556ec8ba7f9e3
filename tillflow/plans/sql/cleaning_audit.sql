SELECT CAST(step AS INT) AS step, tool, CAST(rows_before AS BIGINT) AS rows_before,
       CAST(rows_after AS BIGINT) AS rows_after, CAST(rows_before - rows_after AS BIGINT) AS rows_removed
FROM (VALUES
  (1, 'drop_duplicates', (SELECT count(*) FROM invoice_lines), (SELECT count(*) FROM dedup)),
  (2, 'drop_missing', (SELECT count(*) FROM dedup), (SELECT count(*) FROM present)),
  (3, 'drop_cancellation_pairs', (SELECT count(*) FROM present), (SELECT count(*) FROM uncancelled)),
  (4, 'drop_by_range', (SELECT count(*) FROM uncancelled), (SELECT count(*) FROM uncancelled WHERE Quantity > 0)),
  (5, 'drop_by_range', (SELECT count(*) FROM uncancelled WHERE Quantity > 0), (SELECT count(*) FROM positive)),
  (6, 'convert_date', (SELECT count(*) FROM positive), (SELECT count(*) FROM clean))
) t(step, tool, rows_before, rows_after)
