-- uses: winners
SELECT
  (SELECT count(DISTINCT source_file) FROM reading_batches) AS files_read,
  (SELECT count(*) FROM reading_batches) AS batches_total,
  (SELECT count(DISTINCT batch_id) FROM reading_batches) AS batches_unique,
  (SELECT count(*) - count(DISTINCT batch_id) FROM reading_batches) AS batches_duplicate_discarded,
  (SELECT count(*) FROM winners WHERE len(readings) = 0) AS empty_batches,
  (SELECT CAST(coalesce(sum(coalesce(len(readings), 0)), 0) AS BIGINT) FROM winners) AS readings_total,
  (SELECT count(*) FROM matched WHERE ts < commissioned_at) AS pre_commissioning_dropped,
  (SELECT count(*) FROM curated) AS readings_kept
