-- uses: winners
SELECT device_id, max(ts) AS last_ts FROM curated GROUP BY device_id
