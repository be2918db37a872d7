paired AS (
    SELECT *, date_trunc('hour', ts) AS hour_utc, epoch_us(ts) // 1000000 AS s,
           row_number() OVER w AS rn,
           lead(epoch_us(ts) // 1000000) OVER w AS next_s,
           lead(rate) OVER w AS next_rate,
           lead(ts) OVER w AS next_ts
    FROM curated WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id, date_trunc('hour', ts) ORDER BY ts, batch_id, reading_pos)
),
hourly AS (
    SELECT device_id, arg_min(site_id, rn) AS site_id, arg_min(device_type, rn) AS device_type, hour_utc,
           CAST(count(*) AS BIGINT) AS samples_count,
           avg(value) AS value_avg, min(value) AS value_min, max(value) AS value_max,
           CASE WHEN count(*) = 1 THEN 0.0
                WHEN count(rate) < count(*) THEN NULL
                ELSE sum(CASE WHEN next_s IS NOT NULL THEN 0.5 * (rate + next_rate) * (next_s - s) END)
           END AS delivered_units,
           CAST(least(greatest(coalesce(sum(CASE WHEN next_s IS NOT NULL AND state = 'ACTIVE'
                                                THEN next_s - s END), 0), 0), 3600) AS BIGINT) AS active_seconds
    FROM paired GROUP BY device_id, hour_utc
)
