WITH $merged_members
SELECT row_id, customer_id, c.customer_name, c.segment, product_id, p.category, p.sub_category, p.product_name,
       country, state, city, postal_code, l.region, order_date, ship_date, ship_mode, sales, quantity, discount, profit
FROM silver_lines
JOIN customers c USING (customer_id)
JOIN products p USING (product_id)
JOIN places l USING (country, state, city, postal_code)
WHERE order_date IS NOT NULL AND row_id NOT IN (SELECT row_id FROM fact_sales)
