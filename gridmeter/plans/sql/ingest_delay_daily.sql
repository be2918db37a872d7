-- uses: winners
__EXTRA__, d AS (
  SELECT w.device_type, (epoch_ms(timezone('UTC', try_cast(w.ingested_at AS TIMESTAMPTZ))) - epoch_ms(m.last_ts)) / 1000.0 AS delay,
         CAST(m.last_ts AS DATE) AS day
  FROM winners w JOIN (SELECT batch_id, max(ts) AS last_ts FROM exploded GROUP BY batch_id) m USING (batch_id)
  WHERE m.last_ts IS NOT NULL)
SELECT device_type, day, count(*) AS batches,
       quantile_disc(delay, 0.5) AS p50, quantile_disc(delay, 0.95) AS p95, max(delay) AS max_delay
FROM d GROUP BY 1, 2
