WITH owned AS (
    SELECT *, first(_load_id) OVER (PARTITION BY row_id ORDER BY _ingested_at, _load_id) AS first_load FROM bronze_raw
)
SELECT _load_id, count(*) AS row_count, count(DISTINCT _source_file) AS files, min(_ingested_at) AS started_at,
       max(_ingested_at) AS ended_at, count(*) - count(row_id) AS null_ids, count(DISTINCT row_id) AS distinct_ids,
       count(DISTINCT row_id) FILTER (first_load = _load_id) AS new_ids,
       count(DISTINCT row_id) FILTER (first_load <> _load_id) AS resent_ids
FROM owned
GROUP BY _load_id
