starts AS (
    SELECT device_id, site_id,
           date_trunc('hour', timezone('UTC', commissioned_at) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND) AS first_h
    FROM devices
    WHERE expected_interval_s <= 300 AND commissioned_at IS NOT NULL
),
lasts AS (
    SELECT device_id, date_trunc('hour', max(ts)) AS last_h FROM curated WHERE ts IS NOT NULL GROUP BY device_id
),
seen AS (
    SELECT DISTINCT device_id, date_trunc('hour', ts) AS hour_utc FROM curated WHERE ts IS NOT NULL
),
grid AS (
    SELECT s.device_id, min(s.site_id) AS site_id, g.hour_utc
    FROM starts s JOIN lasts l USING (device_id),
         LATERAL (SELECT unnest(generate_series(s.first_h, l.last_h, INTERVAL 1 HOUR)) AS hour_utc) g
    WHERE s.first_h <= l.last_h
    GROUP BY s.device_id, g.hour_utc
)
