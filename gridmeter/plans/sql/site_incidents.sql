-- uses: winners trailing silence rules
__EXTRA__, lasting AS (
    SELECT *, CASE WHEN rule_id = 'R4' THEN ts + INTERVAL 1 HOUR ELSE ts END AS until
    FROM anomalies WHERE site_id IS NOT NULL AND ts IS NOT NULL
),
marked AS (
    SELECT *, max(until) OVER (PARTITION BY site_id ORDER BY ts, rule_id, device_id, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
    FROM lasting
),
numbered AS (
    SELECT *, count(CASE WHEN reached IS NULL OR ts > reached + INTERVAL 15 MINUTE THEN 1 END)
              OVER (PARTITION BY site_id ORDER BY ts, rule_id, device_id, batch_id ROWS UNBOUNDED PRECEDING) AS incident
    FROM marked
)
SELECT site_id, min(ts) AS start_ts, max(until) AS end_ts, count(DISTINCT device_id) AS devices, count(*) AS anomalies,
       {'R1': count(*) FILTER (rule_id = 'R1'), 'R2': count(*) FILTER (rule_id = 'R2'),
        'R3': count(*) FILTER (rule_id = 'R3'), 'R4': count(*) FILTER (rule_id = 'R4')} AS by_rule
FROM numbered GROUP BY site_id, incident
