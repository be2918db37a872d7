timed AS (
    SELECT *,
           lead(ts) OVER w AS next_ts,
           lag(ts) OVER w AS prev_ts,
           lag(state) OVER w AS prev_state,
           row_number() OVER w AS seq
    FROM curated WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY ts, batch_id, reading_pos)
),
intervals AS (
    SELECT device_id, min(expected_interval_s) AS expected_interval_s
    FROM devices WHERE expected_interval_s IS NOT NULL GROUP BY device_id
)
