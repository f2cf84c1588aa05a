SELECT (row_number() OVER (ORDER BY sum(sales) DESC, product_id))::INTEGER AS position, product_id, product_name,
       sum(sales) AS total_sales, sum(profit) AS total_profit, $margin
FROM fact_sales JOIN dim_product USING (product_sk)
GROUP BY product_id, product_name
QUALIFY position <= 10
