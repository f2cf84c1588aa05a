customers AS (
    SELECT customer_id, customer_name, segment, false AS is_new FROM dim_customer
    UNION ALL
    SELECT customer_id, max(customer_name), max(segment), true
    FROM silver_lines ANTI JOIN dim_customer USING (customer_id) GROUP BY customer_id
),
products AS (
    SELECT product_id, category, sub_category, product_name, false AS is_new FROM dim_product
    UNION ALL
    SELECT product_id, max(category), max(sub_category), max(product_name), true
    FROM silver_lines ANTI JOIN dim_product USING (product_id) GROUP BY product_id
),
places AS (
    SELECT country, state, city, postal_code, region, false AS is_new FROM dim_location
    UNION ALL
    SELECT country, state, city, postal_code, max(region), true
    FROM silver_lines ANTI JOIN dim_location USING (country, state, city, postal_code)
    GROUP BY country, state, city, postal_code
)
