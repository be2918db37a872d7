-- uses: winners hourly
__EXTRA__, held AS (
    SELECT site_id, hour_utc, ts, coalesce(next_ts, hour_utc + INTERVAL 1 HOUR) AS until,
           CASE WHEN rate IS NULL OR isnan(rate) THEN 0 ELSE rate END AS rate
    FROM paired WHERE site_id IS NOT NULL
),
moments AS (
    -- Demand only rises when some reading starts or ends, so these moments include the peak.
    SELECT DISTINCT site_id, hour_utc, ts AS moment FROM held
    UNION SELECT DISTINCT site_id, hour_utc, until FROM held
),
demand AS (
    SELECT m.site_id, m.hour_utc, m.moment, sum(h.rate) AS rate
    FROM moments m JOIN held h ON h.site_id = m.site_id AND h.hour_utc = m.hour_utc AND h.ts <= m.moment AND m.moment < h.until
    GROUP BY m.site_id, m.hour_utc, m.moment
)
SELECT site_id, CAST(hour_utc AS DATE) AS day, rate AS peak_rate, moment AS peak_ts
FROM demand
QUALIFY row_number() OVER (PARTITION BY site_id, CAST(hour_utc AS DATE) ORDER BY round(rate, 6) DESC, moment) = 1
