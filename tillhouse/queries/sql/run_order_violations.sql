WITH $runs,
flagged AS (
    SELECT run_id, load_id, feed, step, started_at,
           step IN ('silver', 'gold') AND NOT EXISTS (
               SELECT 1 FROM runs d
               WHERE d.load_id = r.load_id AND d.step = if(r.step = 'gold', 'silver', 'bronze') AND d.status = 'ok'
                 AND d.ended_at <= r.started_at
           ) AS too_early,
           EXISTS (
               SELECT 1 FROM runs o
               WHERE o.feed = r.feed AND o.step = r.step AND o.load_id <> r.load_id
                 AND o.started_at < r.started_at AND o.ended_at > r.started_at
           ) AS overlapping
    FROM runs r
)
SELECT * FROM flagged WHERE too_early OR overlapping
