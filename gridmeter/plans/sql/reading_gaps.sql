-- uses: winners sequence
SELECT t.device_id, t.ts AS gap_start, t.next_ts AS gap_end,
       (epoch_us(t.next_ts) - epoch_us(t.ts)) / 1000000.0 AS gap_seconds, i.expected_interval_s
FROM timed t JOIN intervals i USING (device_id)
WHERE t.next_ts IS NOT NULL AND epoch_us(t.next_ts) - epoch_us(t.ts) > 3 * 1000000 * i.expected_interval_s
