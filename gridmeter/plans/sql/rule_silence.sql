-- uses: winners silence
SELECT 'R4' AS rule_id, g.device_id, g.site_id, g.hour_utc AS ts, 'error' AS severity,
       CAST(NULL AS VARCHAR) AS batch_id, strftime(g.hour_utc, '%Y-%m-%dT%H:00:00.000Z') AS details
FROM grid g ANTI JOIN seen s ON g.device_id = s.device_id AND g.hour_utc = s.hour_utc
