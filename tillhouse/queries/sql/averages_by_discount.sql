WITH $star
SELECT category, discount, count(*) AS line_count, avg(sales) AS avg_sales, avg(quantity) AS avg_quantity,
       avg(profit) AS avg_profit, $margin
FROM star
GROUP BY category, discount
