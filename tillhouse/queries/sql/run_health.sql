WITH $runs
SELECT scheduled_at::DATE AS run_date, feed, step, count(DISTINCT load_id) AS loads,
       count(DISTINCT load_id) FILTER (status = 'ok') AS loads_ok, count(*) AS attempts,
       count(*) FILTER (status = 'failed') AS failed_attempts, count(*) - count(ended_at) AS unfinished_attempts,
       avg(date_diff('microsecond', started_at, ended_at) / 1e6) FILTER (status = 'ok') AS avg_seconds,
       max(date_diff('microsecond', started_at, ended_at) / 1e6) FILTER (status = 'ok') AS max_seconds,
       coalesce(sum(rows_read) FILTER (status = 'ok'), 0)::BIGINT AS rows_read,
       coalesce(sum(rows_rejected) FILTER (status = 'ok'), 0)::BIGINT AS rows_rejected
FROM runs
GROUP BY run_date, feed, step
