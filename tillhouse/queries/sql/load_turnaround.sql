WITH loads AS (
    SELECT feed, min(scheduled_at) AS due,
           date_diff('microsecond', due, min(ended_at) FILTER (step = 'gold' AND status = 'ok')) / 1e6 AS taken
    FROM run_log
    GROUP BY feed, load_id
)
SELECT due::DATE AS run_date, feed, count(*) AS loads, count(*) - count(taken) AS unfinished_loads,
       count(*) FILTER (taken > 3600) AS late_loads, avg(taken) AS avg_seconds, max(taken) AS max_seconds
FROM loads
GROUP BY ALL
