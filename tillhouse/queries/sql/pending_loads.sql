WITH $runs,
loads AS (
    SELECT _load_id, count(*) AS bronze_rows, min(_ingested_at) AS ingested_at,
           CASE WHEN _load_id NOT IN (SELECT load_id FROM runs WHERE step = 'silver' AND status = 'ok') THEN 'silver'
                WHEN _load_id NOT IN (SELECT load_id FROM runs WHERE step = 'gold' AND status = 'ok') THEN 'gold'
           END AS next_step
    FROM bronze_raw GROUP BY _load_id
)
SELECT _load_id, next_step, bronze_rows, ingested_at, count(run_id) AS attempts,
       first(status ORDER BY started_at DESC, run_id DESC) AS last_status
FROM loads LEFT JOIN runs ON load_id = _load_id AND step = next_step
WHERE next_step IS NOT NULL
GROUP BY ALL
