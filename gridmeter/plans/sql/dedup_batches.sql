-- uses: winners
SELECT batch_id, device_id, site_id, device_type, ingested_at, readings, source_file, line_number FROM winners
