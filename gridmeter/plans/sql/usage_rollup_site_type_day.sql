-- uses: winners hourly
SELECT 'site_type' AS level, CAST(hour_utc AS DATE) AS day, site_id, device_type,
       sum(delivered_units) AS delivered_units, count(DISTINCT device_id) AS devices
FROM hourly WHERE site_id IS NOT NULL AND device_type IS NOT NULL GROUP BY 2, 3, 4
UNION ALL
SELECT 'site', CAST(hour_utc AS DATE), site_id, CAST(NULL AS VARCHAR), sum(delivered_units), count(DISTINCT device_id)
FROM hourly WHERE site_id IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'all', CAST(hour_utc AS DATE), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR), sum(delivered_units), count(DISTINCT device_id)
FROM hourly GROUP BY 2
