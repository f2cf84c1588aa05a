WITH customer_sales AS (
    SELECT * FROM silver_lines
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date DESC NULLS LAST, row_id DESC) = 1
),
product_sales AS (
    SELECT * FROM silver_lines
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY order_date DESC NULLS LAST, row_id DESC) = 1
),
compared AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, unnest(['customer_name', 'segment']) AS attribute,
           unnest([d.customer_name, d.segment]) AS stored_value, unnest([s.customer_name, s.segment]) AS latest_value,
           row_id AS latest_row_id
    FROM dim_customer d JOIN customer_sales s USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, unnest(['category', 'sub_category', 'product_name']),
           unnest([d.category, d.sub_category, d.product_name]), unnest([s.category, s.sub_category, s.product_name]),
           row_id
    FROM dim_product d JOIN product_sales s USING (product_id)
)
SELECT * FROM compared WHERE member_id <> 'UNKNOWN' AND latest_value NOT IN (stored_value, 'UNKNOWN')
