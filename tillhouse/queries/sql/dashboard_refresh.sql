WITH $star
SELECT 'kpi' AS visual, NULL::VARCHAR AS label, NULL::VARCHAR AS sub_label, $measures FROM star HAVING count(*) > 0
UNION ALL SELECT 'month', strftime(order_month, '%Y-%m'), NULL, $measures FROM star GROUP BY order_month
UNION ALL SELECT 'category', category, sub_category, $measures FROM star GROUP BY category, sub_category
UNION ALL SELECT 'segment', segment, NULL, $measures FROM star GROUP BY segment
UNION ALL SELECT 'state', country, state, $measures FROM star GROUP BY country, state
UNION ALL (
    SELECT 'top_product', product_id, product_name, $measures FROM star WHERE product_id IS NOT NULL
    GROUP BY product_id, product_name ORDER BY total_sales DESC, product_id LIMIT 10
)
