-- uses: winners trailing
SELECT 'R3' AS rule_id, device_id, site_id, ts, 'warning' AS severity, batch_id,
       printf('%.2f', (value - mu) / sigma) AS details
FROM trail30 WHERE value IS NOT NULL AND sigma > 0 AND abs(value - mu) > 5 * sigma
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id, reading_pos) = 1
