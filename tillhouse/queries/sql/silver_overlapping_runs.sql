WITH $typed, $new_sales
SELECT row_id, 1::BIGINT AS copies, false AS is_new FROM silver_lines
UNION
SELECT min(id), 1, true FROM candidates GROUP BY order_id, product_id, customer_id
