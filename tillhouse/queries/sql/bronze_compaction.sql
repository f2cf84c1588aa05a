SELECT _ingested_at::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT bronze_raw) AS distinct_rows,
       count(DISTINCT _load_id) AS loads, min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM bronze_raw
GROUP BY ingest_date
