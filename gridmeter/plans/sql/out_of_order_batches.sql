-- uses: winners
__EXTRA__, b AS (
  SELECT w.batch_id, w.device_id, w.source_file, w.line_number, m.min_ts, m.max_ts
  FROM winners w LEFT JOIN (SELECT batch_id, min(ts) AS min_ts, max(ts) AS max_ts FROM exploded GROUP BY batch_id) m USING (batch_id)),
p AS (SELECT *, max(max_ts) OVER (PARTITION BY device_id ORDER BY source_file, line_number
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts FROM b)
SELECT batch_id, device_id, source_file, line_number, min_ts, prior_max_ts,
       (epoch_us(prior_max_ts) - epoch_us(min_ts)) / 1000000.0 AS behind_seconds
FROM p WHERE min_ts < prior_max_ts
