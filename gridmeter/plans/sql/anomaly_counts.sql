-- uses: winners trailing silence rules
SELECT d.dimension, d.name,
       CAST((SELECT count(*) FROM anomalies a WHERE (d.dimension = 'rule' AND a.rule_id = d.name)
                                           OR (d.dimension = 'severity' AND a.severity = d.name)) AS BIGINT) AS anomalies
FROM (VALUES ('rule', 'R1'), ('rule', 'R2'), ('rule', 'R3'), ('rule', 'R4'),
             ('severity', 'error'), ('severity', 'warning')) d(dimension, name)
