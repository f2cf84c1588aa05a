WITH $typed,
deliveries AS (
    SELECT *, no_customer OR bad_date AS bad, min(_ingested_at) OVER (PARTITION BY id) AS first_at
    FROM typed WHERE id IS NOT NULL
)
SELECT id AS row_id, first_at AS quarantined_at, count(*) FILTER (bad) AS bad_deliveries,
       if(bool_and(bad), 'waiting', 'released') AS status, min(_ingested_at) FILTER (NOT bad) AS released_at,
       first(_load_id ORDER BY _ingested_at, _load_id) FILTER (NOT bad) AS released_by
FROM deliveries
GROUP BY id, first_at
HAVING bool_and(bad) FILTER (_ingested_at = first_at)
