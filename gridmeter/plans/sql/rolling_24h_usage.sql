-- uses: winners hourly
SELECT a.device_id, a.hour_utc, sum(b.delivered_units) AS units_24h, count(*) AS hours_24h
FROM hourly a JOIN hourly b ON a.device_id = b.device_id
 AND b.hour_utc > a.hour_utc - INTERVAL 24 HOUR AND b.hour_utc <= a.hour_utc
GROUP BY a.device_id, a.hour_utc
