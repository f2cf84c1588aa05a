WITH $typed,
traced AS (
    SELECT s.row_id, s.order_date, count(id) AS deliveries,
           min({'time': _ingested_at, 'load': _load_id, 'file': _source_file})
               FILTER (_ingested_at <= _processed_at) AS origin
    FROM silver_lines s LEFT JOIN typed ON id = s.row_id
    GROUP BY s.row_id, s.order_date
)
SELECT row_id, deliveries, origin['load'] AS origin_load_id, origin['file'] AS origin_file,
       origin['time'] AS origin_ingested_at, fact_sk,
       CASE WHEN fact_sk IS NOT NULL THEN 'gold' WHEN order_date IS NULL THEN 'discarded' ELSE 'pending' END AS destination
FROM traced LEFT JOIN fact_sales USING (row_id)
