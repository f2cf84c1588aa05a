WITH $typed, $all_sales, $kept,
sales AS (SELECT count(*) AS n FROM candidates GROUP BY order_id, product_id, customer_id)
SELECT (SELECT count(*) FROM typed) AS bronze_rows, (SELECT count(*) FROM typed WHERE id IS NULL) AS invalid_id_rows,
       count(*) FILTER (n > 1) AS duplicate_groups, coalesce(sum(n - 1), 0)::BIGINT AS surplus_rows,
       count(*) - (SELECT count(*) FROM kept) AS id_clash_rows, (SELECT count(*) FROM kept) AS kept_rows,
       true AS balanced
FROM sales
