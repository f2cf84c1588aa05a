SELECT row_id, _ingested_at AS passed_at, min(_load_id) AS _load_id
FROM bronze_raw b
WHERE row_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM bronze_raw e
    WHERE e.row_id = b.row_id AND e._ingested_at < b._ingested_at AND e._ingested_at >= b._ingested_at - INTERVAL 24 HOUR
)
GROUP BY row_id, _ingested_at
