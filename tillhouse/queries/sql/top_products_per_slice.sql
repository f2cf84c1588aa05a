WITH $star
SELECT order_year, region, category,
       (row_number() OVER (PARTITION BY order_year, region, category ORDER BY sum(sales) DESC, product_id))::INTEGER
           AS position,
       product_id, product_name, sum(sales) AS total_sales, sum(profit) AS total_profit, $margin
FROM star
WHERE order_year IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL
GROUP BY order_year, region, category, product_id, product_name
QUALIFY position <= 10
