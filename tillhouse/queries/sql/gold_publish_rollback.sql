WITH $merged_members,
pairs AS (
    SELECT order_date, ship_date FROM dim_date
    UNION ALL (
        SELECT order_date, ship_date FROM silver_lines WHERE order_date IS NOT NULL
        EXCEPT
        SELECT order_date, ship_date FROM dim_date
    )
),
ids AS (SELECT row_id FROM fact_sales UNION SELECT row_id FROM silver_lines WHERE order_date IS NOT NULL),
sizes (table_name, old_rows, new_rows) AS (
    SELECT 'dim_customer', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM customers)
    UNION ALL SELECT 'dim_product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM products)
    UNION ALL SELECT 'dim_location', (SELECT count(*) FROM dim_location), (SELECT count(*) FROM places)
    UNION ALL SELECT 'dim_date', (SELECT count(*) FROM dim_date), (SELECT count(*) FROM pairs)
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), (SELECT count(*) FROM ids)
)
SELECT unnest(['before', 'after_failure', 'after_retry', 'after_rerun']) AS phase, table_name,
       unnest([old_rows, old_rows, new_rows, new_rows]) AS row_count
FROM sizes
