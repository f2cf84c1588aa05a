WITH $runs,
failures AS (
    SELECT *, trim(regexp_replace(split_part(error_text, chr(10), 1), '[0-9]+', '#', 'g'), ' ') AS first_line,
           EXISTS (SELECT 1 FROM runs o WHERE o.load_id = r.load_id AND o.step = r.step AND o.status = 'ok') AS resolved
    FROM runs r WHERE status = 'failed'
)
SELECT step, coalesce(nullif(first_line, ''), 'UNKNOWN') AS signature, count(*) AS failures,
       count(DISTINCT feed) AS feeds, count(DISTINCT load_id) AS loads, min(started_at) AS first_seen,
       max(started_at) AS last_seen, count(DISTINCT load_id) FILTER (NOT resolved) AS unresolved_loads
FROM failures
GROUP BY step, signature
HAVING count(*) > 1
