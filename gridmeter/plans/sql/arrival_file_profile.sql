WITH once AS (SELECT DISTINCT ON (source_file, line_number) * FROM reading_batches),
firsts AS (SELECT batch_id, min((source_file, line_number)) AS pos FROM once GROUP BY batch_id)
SELECT o.source_file, count(DISTINCT o.line_number) AS lines, count(DISTINCT o.batch_id) AS batches,
       count(*) FILTER (WHERE (o.source_file, o.line_number) <> f.pos) AS retry_copies,
       CAST(coalesce(sum(coalesce(len(o.readings), 0)), 0) AS BIGINT) AS readings, count(DISTINCT o.device_id) AS devices
FROM once o JOIN firsts f USING (batch_id) GROUP BY o.source_file
