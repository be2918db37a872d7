-- uses: winners
SELECT DISTINCT device_id, date_trunc('hour', ts) AS hour_utc FROM curated WHERE ts IS NOT NULL
