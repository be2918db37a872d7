-- uses: winners hourly
SELECT site_id, hour_utc, units,
       sum(units) OVER (PARTITION BY site_id ORDER BY hour_utc ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_units
FROM (SELECT site_id, hour_utc, coalesce(sum(delivered_units), 0.0) AS units FROM hourly WHERE site_id IS NOT NULL GROUP BY 1, 2)
