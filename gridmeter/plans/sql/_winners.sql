winners AS (
    SELECT * FROM reading_batches
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY source_file, line_number) = 1
),
exploded AS (
    SELECT w.batch_id, w.device_id, w.site_id, w.device_type, w.ingested_at, w.source_file, w.line_number,
           CAST(t.i AS INTEGER) AS reading_pos,
           timezone('UTC', try_cast(w.readings[t.i + 1].ts AS TIMESTAMPTZ)) AS ts,
           CASE WHEN isnan(w.readings[t.i + 1].value) THEN NULL ELSE w.readings[t.i + 1].value END AS value,
           w.readings[t.i + 1].rate AS rate,
           w.readings[t.i + 1].state AS state,
           w.readings[t.i + 1].temperature AS temperature
    FROM (SELECT * FROM winners WHERE len(readings) > 0) w,
         LATERAL (SELECT unnest(range(len(w.readings))) AS i) t
),
matched AS (
    SELECT e.*, timezone('UTC', d.commissioned_at) AS commissioned_at
    FROM exploded e LEFT JOIN devices d ON e.device_id = d.device_id
),
curated AS (
    SELECT batch_id, device_id, site_id, device_type, ingested_at, source_file, line_number,
           reading_pos, ts, value, rate, state, temperature
    FROM matched WHERE NOT coalesce(ts < commissioned_at, false)
)
