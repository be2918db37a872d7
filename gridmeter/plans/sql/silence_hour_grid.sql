-- uses: winners silence
SELECT g.device_id, g.hour_utc, s.device_id IS NOT NULL AS observed
FROM grid g LEFT JOIN seen s ON g.device_id = s.device_id AND g.hour_utc = s.hour_utc
