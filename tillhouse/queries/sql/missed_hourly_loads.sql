WITH $runs,
logged AS (SELECT *, date_trunc('hour', scheduled_at) AS due FROM runs),
expected AS (SELECT feed, unnest(generate_series(min(due), max(due), INTERVAL 1 HOUR)) AS due FROM logged GROUP BY feed),
unserved AS (
    SELECT feed, due, count(*) FILTER (step = 'bronze' AND status = 'failed') AS failures,
           due - to_hours(row_number() OVER (PARTITION BY feed ORDER BY due)) AS gap
    FROM expected LEFT JOIN logged USING (feed, due)
    GROUP BY feed, due HAVING count(*) FILTER (step = 'bronze' AND status = 'ok') = 0
)
SELECT feed, min(due) AS first_hour, max(due) AS last_hour, count(*) AS missed_hours,
       sum(failures)::BIGINT AS failed_attempts
FROM unserved
GROUP BY feed, gap
