-- uses: winners
__EXTRA__, rates AS (SELECT device_type, count(*) AS n, count(DISTINCT (unit_price, currency)) AS k FROM rate_card GROUP BY 1),
used AS (SELECT device_type FROM devices UNION SELECT device_type FROM winners)
SELECT device_type, 'repeated_price' AS issue, n AS rows FROM rates WHERE n >= 2
UNION ALL SELECT device_type, 'conflicting_price', n FROM rates WHERE k > 1
UNION ALL SELECT u.device_type, 'unpriced_type', (SELECT count(*) FROM winners w WHERE w.device_type = u.device_type)
  FROM used u WHERE u.device_type IS NOT NULL AND u.device_type NOT IN (SELECT device_type FROM rates)
UNION ALL SELECT device_type, 'unused_price', n FROM rates WHERE device_type NOT IN (SELECT device_type FROM used WHERE device_type IS NOT NULL)
