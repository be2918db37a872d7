-- uses: winners hourly billing
SELECT site_id, CAST(hour_utc AS DATE) AS day, currency,
       sum(total_delivered_units) AS total_delivered_units, sum(amount) AS amount, count(DISTINCT hour_utc) AS billed_hours
FROM billing GROUP BY 1, 2, 3
