billing AS (
    SELECT h.site_id, h.hour_utc, h.device_type,
           coalesce(sum(h.delivered_units), 0.0) AS total_delivered_units,
           coalesce(sum(h.delivered_units), 0.0) * r.unit_price AS amount,
           r.currency
    FROM hourly h JOIN rate_card r ON h.device_type = r.device_type
    WHERE h.site_id IS NOT NULL
    GROUP BY h.site_id, h.hour_utc, h.device_type, r.unit_price, r.currency
)
