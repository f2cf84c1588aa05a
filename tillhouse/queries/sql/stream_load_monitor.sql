WITH $typed
SELECT date_trunc('hour', _ingested_at) AS hour_start, count(*) AS row_count, count(*) - count(id) AS bad_ids,
       count(*) - count(ordered) AS bad_dates, count(*) FILTER (no_customer) AS no_customer,
       count(*) FILTER (_ingested_at::DATE - ordered > 7) AS late_rows
FROM typed
GROUP BY hour_start
