WITH lines AS (SELECT *, if(_processed_at < TIMESTAMP '2024-01-01', 1, 2) AS run FROM silver_lines),
customers AS (
    SELECT customer_id, max(customer_name) AS customer_name, max(segment) AS segment
    FROM lines GROUP BY customer_id, run QUALIFY run = min(run) OVER (PARTITION BY customer_id)
),
products AS (
    SELECT product_id, max(category) AS category, max(sub_category) AS sub_category, max(product_name) AS product_name
    FROM lines GROUP BY product_id, run QUALIFY run = min(run) OVER (PARTITION BY product_id)
)
SELECT row_id, run, customer_id, c.customer_name, c.segment, product_id, p.category, p.sub_category, p.product_name,
       order_date, ship_mode, sales, quantity, discount, profit
FROM lines JOIN customers c USING (customer_id) JOIN products p USING (product_id)
WHERE order_date IS NOT NULL
