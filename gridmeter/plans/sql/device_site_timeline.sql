-- uses: winners
__EXTRA__, linked AS (
    SELECT *, row_number() OVER w AS n, lag(site_id) OVER w AS before
    FROM curated WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY ts, batch_id, reading_pos)
),
numbered AS (
    SELECT *, sum(CASE WHEN n = 1 OR site_id <> before THEN 1 ELSE 0 END) OVER (PARTITION BY device_id ORDER BY n) AS period
    FROM linked
)
SELECT device_id, CAST(period AS BIGINT) AS period, site_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings
FROM numbered GROUP BY device_id, period, site_id
