-- uses: winners hourly trailing silence rules
SELECT device_id, day, CAST(sum(samples) AS BIGINT) AS samples,
       CAST(sum(r1) AS BIGINT) AS r1, CAST(sum(r2) AS BIGINT) AS r2,
       CAST(sum(r3) AS BIGINT) AS r3, CAST(sum(r4) AS BIGINT) AS r4
FROM (
    SELECT device_id, CAST(hour_utc AS DATE) AS day, samples_count AS samples, 0 AS r1, 0 AS r2, 0 AS r3, 0 AS r4
    FROM hourly
    UNION ALL
    SELECT device_id, CAST(ts AS DATE), 0, CAST(rule_id = 'R1' AS INTEGER), CAST(rule_id = 'R2' AS INTEGER),
           CAST(rule_id = 'R3' AS INTEGER), CAST(rule_id = 'R4' AS INTEGER)
    FROM anomalies WHERE ts IS NOT NULL
)
GROUP BY device_id, day
