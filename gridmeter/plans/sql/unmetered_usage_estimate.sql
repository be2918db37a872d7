-- uses: winners
__EXTRA__, ordered AS (
    SELECT device_id, ts, epoch_us(ts) // 1000000 AS s, rate,
           lead(ts) OVER w AS next_ts, lead(epoch_us(ts) // 1000000) OVER w AS next_s, lead(rate) OVER w AS next_rate
    FROM curated WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY device_id ORDER BY ts, batch_id, reading_pos)
),
gaps AS (
    SELECT * FROM ordered
    WHERE date_trunc('hour', ts) < date_trunc('hour', next_ts)
      AND rate IS NOT NULL AND next_rate IS NOT NULL AND NOT isnan(rate) AND NOT isnan(next_rate)
),
parts AS (
    SELECT *, epoch_us(hour_utc) // 1000000 AS h
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', ts), date_trunc('hour', next_ts), INTERVAL 1 HOUR)) AS hour_utc FROM gaps)
),
bounded AS (SELECT *, greatest(s, h) AS a, least(next_s, h + 3600) AS b FROM parts)
SELECT device_id, hour_utc, CAST(sum(b - a) AS BIGINT) AS missing_seconds,
       sum((b - a) * 0.5 * ((rate + (next_rate - rate) * (a - s) / (next_s - s)) + (rate + (next_rate - rate) * (b - s) / (next_s - s)))) AS estimated_units,
       NOT EXISTS (SELECT 1 FROM curated c WHERE c.device_id = bounded.device_id AND date_trunc('hour', c.ts) = bounded.hour_utc) AS silent
FROM bounded WHERE b > a
GROUP BY device_id, hour_utc
