SELECT 'bronze_raw' AS table_name, count(*) AS row_count FROM bronze_raw
UNION ALL SELECT 'silver_lines', count(*) FROM silver_lines
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
