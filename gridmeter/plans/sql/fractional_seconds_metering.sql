-- uses: winners hourly
__EXTRA__, fine AS (
    SELECT device_id, hour_utc,
           CASE WHEN count(*) = 1 THEN 0.0
                WHEN count(rate) < count(*) THEN NULL
                ELSE sum(CASE WHEN next_ts IS NOT NULL
                              THEN 0.5 * (rate + next_rate) * (epoch_us(next_ts) - epoch_us(ts)) / 1e6 END)
           END AS delivered_units,
           coalesce(sum(CASE WHEN next_ts IS NOT NULL AND state = 'ACTIVE' THEN epoch_us(next_ts) - epoch_us(ts) END), 0) AS us
    FROM paired GROUP BY device_id, hour_utc
)
SELECT device_id, hour_utc, f.delivered_units,
       CAST(least(greatest(CASE WHEN us % 1000000 = 500000 THEN 2 * ((us // 1000000 + 1) // 2)
                                ELSE (us + 500000) // 1000000 END, 0), 3600) AS BIGINT) AS active_seconds,
       h.delivered_units AS whole_units, h.active_seconds AS whole_active_seconds
FROM fine f JOIN hourly h USING (device_id, hour_utc)
