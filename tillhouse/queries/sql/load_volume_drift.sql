WITH $runs,
loads AS (
    SELECT * FROM runs WHERE step = 'bronze' AND status = 'ok' AND rows_read IS NOT NULL
    QUALIFY run_id = max(run_id) OVER (PARTITION BY feed, load_id)
)
SELECT feed, load_id, scheduled_at, rows_read,
       lag(rows_read) OVER (PARTITION BY feed ORDER BY scheduled_at, run_id) AS previous_rows,
       rows_read / nullif(previous_rows, 0) AS ratio,
       CASE WHEN previous_rows IS NULL THEN 'first' WHEN rows_read > 2 * previous_rows THEN 'grew'
            WHEN 2 * rows_read < previous_rows THEN 'shrank' ELSE 'normal' END AS alert
FROM loads
