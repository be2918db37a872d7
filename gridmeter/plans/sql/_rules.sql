r1 AS (
    SELECT 'R1' AS rule_id, device_id, site_id, ts, 'error' AS severity, batch_id, CAST(value AS VARCHAR) AS details
    FROM curated WHERE value < 0 OR value > 1000
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id, reading_pos) = 1
),
r2 AS (
    SELECT 'R2' AS rule_id, device_id, site_id, ts, 'warning' AS severity, batch_id, 'FAULT' AS details
    FROM curated WHERE state = 'FAULT'
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id, reading_pos) = 1
),
r3 AS (
    SELECT 'R3' AS rule_id, device_id, site_id, ts, 'warning' AS severity, batch_id,
           printf('%.2f', (value - mu) / sigma) AS details
    FROM trail30 WHERE value IS NOT NULL AND sigma > 0 AND abs(value - mu) > 5 * sigma
    QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id, reading_pos) = 1
),
r4 AS (
    SELECT 'R4' AS rule_id, g.device_id, g.site_id, g.hour_utc AS ts, 'error' AS severity,
           CAST(NULL AS VARCHAR) AS batch_id, strftime(g.hour_utc, '%Y-%m-%dT%H:00:00.000Z') AS details
    FROM grid g ANTI JOIN seen s ON g.device_id = s.device_id AND g.hour_utc = s.hour_utc
),
anomalies AS (
    SELECT * FROM r1 UNION ALL SELECT * FROM r2 UNION ALL SELECT * FROM r3 UNION ALL SELECT * FROM r4
)
