WITH $star
SELECT order_month, region, category, $measures FROM star GROUP BY order_month, region, category
