-- uses: winners
__EXTRA__, lasts AS (SELECT device_id, max(ts) AS last_ts FROM curated GROUP BY 1),
everyone AS (SELECT device_id FROM devices UNION SELECT device_id FROM curated),
t AS (SELECT max(ts) AS t FROM curated)
SELECT e.device_id, l.last_ts, (epoch_us(t.t) - epoch_us(l.last_ts)) / 3600000000.0 AS hours_silent,
       e.device_id IN (SELECT device_id FROM devices) AS registered
FROM everyone e LEFT JOIN lasts l USING (device_id), t
WHERE l.last_ts IS NULL OR l.last_ts < t.t - INTERVAL 24 HOUR
