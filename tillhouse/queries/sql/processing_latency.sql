WITH $typed,
waits AS (
    SELECT _processed_at, date_diff('microsecond', min(_ingested_at), _processed_at) / 1e6 AS seconds
    FROM silver_lines s JOIN typed ON id = s.row_id GROUP BY id, _processed_at
)
SELECT date_trunc('hour', _processed_at) AS processed_hour, count(*) AS row_count, min(seconds) AS min_seconds,
       avg(seconds) AS avg_seconds, max(seconds) AS max_seconds
FROM waits
WHERE seconds >= 0
GROUP BY processed_hour
