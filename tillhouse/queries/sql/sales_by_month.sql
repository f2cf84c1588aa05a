WITH $star
SELECT order_month, $measures FROM star GROUP BY order_month
