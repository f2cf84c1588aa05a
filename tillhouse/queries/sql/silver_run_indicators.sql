WITH $typed,
candidates AS (SELECT * FROM typed WHERE id IS NOT NULL AND NOT no_customer AND NOT bad_date),
$kept
SELECT _load_id, count(*) AS received, count(*) FILTER (id IS NULL OR no_customer OR bad_date) AS rejected,
       received - rejected - coalesce(any_value(n), 0) AS duplicated, coalesce(any_value(n), 0) AS transformed
FROM typed LEFT JOIN (SELECT _load_id, count(*) AS n FROM kept GROUP BY _load_id) USING (_load_id)
GROUP BY _load_id
