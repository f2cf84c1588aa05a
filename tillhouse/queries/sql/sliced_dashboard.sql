WITH $star,
slice AS (FROM star WHERE order_year = 2023 AND order_quarter = 4 AND region = 'NORTH' AND category = 'WORKSHOP')
SELECT 'kpi' AS visual, NULL::VARCHAR AS label, $measures FROM slice HAVING count(*) > 0
UNION ALL SELECT 'month', strftime(order_month, '%Y-%m'), $measures FROM slice GROUP BY order_month
UNION ALL SELECT 'sub_category', sub_category, $measures FROM slice GROUP BY sub_category
UNION ALL SELECT 'segment', segment, $measures FROM slice GROUP BY segment
UNION ALL SELECT 'state', state, $measures FROM slice GROUP BY state
UNION ALL (
    SELECT 'top_product', product_id, $measures FROM slice
    GROUP BY product_id ORDER BY total_sales DESC, product_id LIMIT 10
)
