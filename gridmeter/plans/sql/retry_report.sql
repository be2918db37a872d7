WITH pos AS (
    SELECT DISTINCT ON (batch_id, source_file, line_number) * FROM reading_batches
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY source_file, line_number) AS rk,
           count(*) OVER (PARTITION BY batch_id) AS copies
    FROM pos
),
w AS (SELECT * FROM ranked WHERE rk = 1)
SELECT w.batch_id, w.device_id, w.copies, w.source_file AS winner_file, w.line_number AS winner_line,
       coalesce(len(w.readings) = 0, false) AS winner_empty,
       coalesce(bool_or(l.device_id IS DISTINCT FROM w.device_id OR l.site_id IS DISTINCT FROM w.site_id
                        OR l.device_type IS DISTINCT FROM w.device_type OR l.readings IS DISTINCT FROM w.readings),
                false) AS payload_differs,
       coalesce(bool_or(l.ingested_at < w.ingested_at), false) AS loser_claims_earlier
FROM w JOIN ranked l ON l.batch_id = w.batch_id AND l.rk > 1
WHERE w.copies >= 2
GROUP BY w.batch_id, w.device_id, w.copies, w.source_file, w.line_number, w.readings
