runs AS (SELECT DISTINCT * FROM run_log)
