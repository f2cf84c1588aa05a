WITH customers AS (
    SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment
    FROM silver_lines GROUP BY customer_id, _processed_at
    QUALIFY _processed_at = min(_processed_at) OVER (PARTITION BY customer_id)
),
products AS (
    SELECT product_id, max(category) AS category, max(sub_category) AS sub_category, max(product_name) AS product_name
    FROM silver_lines GROUP BY product_id, _processed_at
    QUALIFY _processed_at = min(_processed_at) OVER (PARTITION BY product_id)
),
places AS (
    SELECT country, state, city, postal_code, max(region) AS region
    FROM silver_lines GROUP BY country, state, city, postal_code, _processed_at
    QUALIFY _processed_at = min(_processed_at) OVER (PARTITION BY country, state, city, postal_code)
)
SELECT row_id, customer_id, c.customer_name, c.segment, product_id, p.category, p.sub_category, p.product_name,
       country, state, city, postal_code, l.region, order_date, ship_date, ship_mode, sales, quantity, discount, profit
FROM silver_lines
JOIN customers c USING (customer_id)
JOIN products p USING (product_id)
JOIN places l USING (country, state, city, postal_code)
WHERE order_date IS NOT NULL
