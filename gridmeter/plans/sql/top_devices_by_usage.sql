-- uses: winners hourly
SELECT site_id, day, CAST(rank AS INTEGER) AS rank, device_id, delivered_units FROM (
  SELECT site_id, day, device_id, delivered_units,
         row_number() OVER (PARTITION BY site_id, day ORDER BY delivered_units DESC, device_id) AS rank
  FROM (SELECT site_id, CAST(hour_utc AS DATE) AS day, device_id, sum(delivered_units) AS delivered_units
        FROM hourly WHERE delivered_units IS NOT NULL AND site_id IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 3
