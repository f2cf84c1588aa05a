WITH $typed
SELECT s.customer_id, s.row_id, s.order_id, s.product_id, s.order_date, s.sales,
       b.row_id AS raw_row_id, b.customer_id AS raw_customer_id, b.order_date AS raw_order_date, b.sales AS raw_sales,
       b._ingested_at, b._source_file, b._load_id
FROM silver_lines s LEFT JOIN typed b ON b.id = s.row_id
WHERE s.customer_id IN ('UNKNOWN', 'WI-00000001')
