WITH $star
SELECT order_year, region, $measures,
       sum(sales)::DOUBLE / nullif(sum(sum(sales)) OVER (PARTITION BY order_year), 0)::DOUBLE AS sales_share
FROM star
GROUP BY order_year, region
