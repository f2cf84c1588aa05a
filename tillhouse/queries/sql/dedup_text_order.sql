WITH $typed
SELECT order_id, product_id, customer_id, count(*) AS row_count,
       first(row_id ORDER BY row_id NULLS FIRST) AS kept_row_id, min(id) AS numeric_row_id,
       min(id) IS DISTINCT FROM first(id ORDER BY row_id NULLS FIRST) AS differs
FROM typed
GROUP BY ALL
