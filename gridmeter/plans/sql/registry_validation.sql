WITH g AS (
  SELECT device_id, count(*) AS n, count(DISTINCT (site_id, device_type, expected_interval_s, commissioned_at)) AS k,
         count(*) FILTER (WHERE commissioned_at IS NULL) AS nc, count(*) FILTER (WHERE expected_interval_s IS NULL) AS ni,
         count(*) FILTER (WHERE site_id IS NULL) AS ns, count(*) FILTER (WHERE device_type IS NULL) AS nt
  FROM devices GROUP BY device_id)
SELECT device_id, 'repeated_device' AS issue, n AS rows FROM g WHERE n >= 2
UNION ALL SELECT device_id, 'conflicting_rows', n FROM g WHERE k > 1
UNION ALL SELECT device_id, 'null_commissioned_at', nc FROM g WHERE nc > 0
UNION ALL SELECT device_id, 'null_expected_interval', ni FROM g WHERE ni > 0
UNION ALL SELECT device_id, 'null_site', ns FROM g WHERE ns > 0
UNION ALL SELECT device_id, 'null_type', nt FROM g WHERE nt > 0
