-- uses: winners
SELECT w.device_id, count(DISTINCT w.batch_id) AS batches,
       CAST((SELECT coalesce(sum(coalesce(len(x.readings), 0)), 0) FROM winners x WHERE x.device_id = w.device_id) AS BIGINT) AS readings,
       (SELECT min(ts) FROM exploded e WHERE e.device_id = w.device_id) AS first_ts,
       (SELECT max(ts) FROM exploded e WHERE e.device_id = w.device_id) AS last_ts
FROM winners w WHERE w.device_id NOT IN (SELECT device_id FROM devices)
GROUP BY w.device_id
