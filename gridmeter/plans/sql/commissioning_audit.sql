-- uses: winners
SELECT r.device_id, r.commissioned_at,
       (SELECT min(ts) FROM exploded e WHERE e.device_id = r.device_id) AS first_reading_ts,
       (SELECT count(*) FROM exploded e WHERE e.device_id = r.device_id AND e.ts < r.commissioned_at) AS readings_before,
       CASE WHEN r.commissioned_at IS NULL THEN (SELECT min(ts) FROM exploded e WHERE e.device_id = r.device_id)
            ELSE (SELECT min(ts) FROM exploded e WHERE e.device_id = r.device_id AND e.ts >= r.commissioned_at) END AS first_kept_ts
FROM (SELECT device_id, min(timezone('UTC', commissioned_at)) AS commissioned_at FROM devices GROUP BY 1) r
