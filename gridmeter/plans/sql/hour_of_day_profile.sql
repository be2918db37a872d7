-- uses: winners hourly
SELECT device_type, CAST(hour(hour_utc) AS INTEGER) AS hour_of_day,
       count(*) AS device_hours, avg(delivered_units) AS avg_units, avg(active_seconds) AS avg_active_seconds
FROM hourly GROUP BY 1, 2
