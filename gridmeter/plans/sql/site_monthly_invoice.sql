-- uses: winners hourly billing
SELECT site_id, strftime(hour_utc, '%Y-%m') AS month, device_type, currency,
       sum(total_delivered_units) AS units, sum(amount) AS amount
FROM billing GROUP BY 1, 2, 3, 4
