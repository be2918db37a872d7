-- uses: winners
SELECT 'R2' AS rule_id, device_id, site_id, ts, 'warning' AS severity, batch_id, 'FAULT' AS details
FROM curated WHERE state = 'FAULT'
QUALIFY row_number() OVER (PARTITION BY device_id, ts ORDER BY batch_id, reading_pos) = 1
