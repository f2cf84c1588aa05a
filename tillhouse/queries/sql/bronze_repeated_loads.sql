WITH loads AS (
    SELECT _load_id, min(_ingested_at) AS started_at, count(*) AS row_count,
           list_sort(list(list_value(*COLUMNS(* EXCLUDE (_ingested_at, _source_file, _load_id))))) AS content
    FROM bronze_raw GROUP BY _load_id
)
SELECT _load_id, first(_load_id) OVER equal AS original_load_id, row_count,
       (row_number() OVER equal)::INTEGER AS copy_number
FROM loads
WINDOW equal AS (PARTITION BY content ORDER BY started_at, _load_id)
QUALIFY copy_number > 1
