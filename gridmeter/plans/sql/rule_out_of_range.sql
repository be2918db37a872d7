-- uses: winners
SELECT 'R1' AS rule_id, device_id, site_id, ts, 'error' AS severity, batch_id,
       CAST(value AS VARCHAR) AS details
FROM curated WHERE value < 0 OR value > 1000
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id, reading_pos) = 1
