-- uses: winners trailing silence rules
SELECT site_id, day, readings, flagged, flagged / readings AS rate
FROM (
    SELECT site_id, day, CAST(sum(r) AS BIGINT) AS readings, CAST(sum(f) AS BIGINT) AS flagged
    FROM (
        SELECT site_id, CAST(ts AS DATE) AS day, 1 AS r, 0 AS f FROM curated WHERE ts IS NOT NULL
        UNION ALL
        SELECT site_id, CAST(ts AS DATE), 0, 1 FROM anomalies WHERE rule_id IN ('R1', 'R2', 'R3') AND ts IS NOT NULL
    )
    GROUP BY site_id, day
)
WHERE readings > 0
