SELECT row_id, customer_id, max(customer_name) OVER customer AS customer_name, max(segment) OVER customer AS segment,
       product_id, max(category) OVER product AS category, max(sub_category) OVER product AS sub_category,
       max(product_name) OVER product AS product_name, country, state, city, postal_code,
       max(region) OVER place AS region, order_date, ship_date, ship_mode, sales, quantity, discount, profit
FROM silver_lines
WINDOW customer AS (PARTITION BY customer_id), product AS (PARTITION BY product_id),
       place AS (PARTITION BY country, state, city, postal_code)
QUALIFY order_date IS NOT NULL
