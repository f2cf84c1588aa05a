WITH $star,
checked (key_columns, repeated_rows, orphan_keys) AS (
    SELECT 'fact_sk', count(*) - count(DISTINCT fact_sk), 0::BIGINT FROM fact_sales
    UNION ALL SELECT 'row_id', count(*) - count(DISTINCT row_id), 0 FROM fact_sales
    UNION ALL SELECT 'customer_id', count(*) - count(DISTINCT customer_id), 0 FROM dim_customer
    UNION ALL SELECT 'product_id', count(*) - count(DISTINCT product_id), 0 FROM dim_product
    UNION ALL SELECT 'order_date, ship_date', count(*) - count(DISTINCT [order_date, ship_date]), 0 FROM dim_date
    UNION ALL SELECT 'country, state, city, postal_code',
                     count(*) - count(DISTINCT [country, state, city, postal_code]), 0 FROM dim_location
    UNION ALL SELECT 'customer_sk', count(*) - count(DISTINCT customer_sk),
                     (SELECT count(DISTINCT customer_sk) FROM star WHERE customer_id IS NULL) FROM dim_customer
    UNION ALL SELECT 'product_sk', count(*) - count(DISTINCT product_sk),
                     (SELECT count(DISTINCT product_sk) FROM star WHERE product_id IS NULL) FROM dim_product
    UNION ALL SELECT 'location_sk', count(*) - count(DISTINCT location_sk),
                     (SELECT count(DISTINCT location_sk) FROM star WHERE city IS NULL) FROM dim_location
    UNION ALL SELECT 'date_sk', count(*) - count(DISTINCT date_sk),
                     (SELECT count(DISTINCT date_sk) FROM star WHERE order_date IS NULL) FROM dim_date
)
SELECT *, repeated_rows + orphan_keys = 0 AS passed FROM checked
