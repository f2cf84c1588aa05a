candidates AS (
    SELECT * FROM (SELECT *, id IN (SELECT row_id FROM silver_lines) AS known FROM typed WHERE id IS NOT NULL)
    QUALIFY NOT bool_or(known) OVER (PARTITION BY order_id, product_id, customer_id)
)
