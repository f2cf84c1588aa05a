WITH $typed,
keyed AS (
    SELECT id, coalesce(nullif(trim(COLUMNS(['order_id', 'product_id', 'customer_id']), ' '), ''), 'UNKNOWN'),
           [typed.order_id, typed.product_id, typed.customer_id] AS spelling
    FROM typed WHERE id IS NOT NULL
)
SELECT order_id, product_id, customer_id, min(id) AS kept_row_id, count(*) AS row_count,
       count(DISTINCT spelling) AS raw_spellings
FROM keyed
GROUP BY ALL
