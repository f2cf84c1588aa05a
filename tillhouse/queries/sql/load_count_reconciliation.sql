WITH $runs,
claims AS (
    SELECT load_id, rows_read - coalesce(rows_rejected, 0) AS logged_rows FROM runs WHERE step = 'bronze' AND status = 'ok'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY load_id)
),
holdings AS (SELECT _load_id AS load_id, count(*) AS n FROM bronze_raw GROUP BY _load_id)
SELECT load_id, logged_rows, coalesce(n, 0) AS stored_rows,
       CASE WHEN logged_rows IS NULL THEN 'unlogged' WHEN stored_rows = logged_rows THEN 'match'
            WHEN stored_rows < logged_rows THEN 'short' ELSE 'surplus' END AS status
FROM claims FULL JOIN holdings USING (load_id)
