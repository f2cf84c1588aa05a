WITH $landed
SELECT * EXCLUDE (_ingested_at, _load_id) FROM landed ANTI JOIN bronze_raw USING (row_id)
