WITH $typed,
withdrawn AS (SELECT _load_id FROM bronze_raw GROUP BY _load_id ORDER BY count(*) DESC, _load_id LIMIT 1),
earlier AS (WITH $all_sales, $kept, $cleaned FROM cleaned WHERE order_date IS NOT NULL),
later AS (
    WITH candidates AS (FROM typed ANTI JOIN withdrawn USING (_load_id) WHERE id IS NOT NULL), $kept, $cleaned
    FROM cleaned WHERE order_date IS NOT NULL
)
SELECT row_id,
       CASE WHEN n.row_id IS NULL THEN 'removed' WHEN o.row_id IS NULL THEN 'added'
            WHEN o.order_date <> n.order_date OR o.sales <> n.sales THEN 'changed' ELSE 'kept' END AS action,
       o.order_date AS old_order_date, n.order_date AS new_order_date, o.sales AS old_sales, n.sales AS new_sales
FROM earlier o FULL JOIN later n USING (row_id)
