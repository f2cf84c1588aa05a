WITH $star,
sold AS (FROM star WHERE order_month IS NOT NULL AND region IS NOT NULL AND category IS NOT NULL),
both_years AS (
    SELECT order_month, region, category, sales, profit, 0 AS prior FROM sold
    UNION ALL
    SELECT (order_month + INTERVAL 1 YEAR)::DATE, region, category, 0, 0, sales FROM sold
)
SELECT order_month, region, category, sum(sales) AS total_sales, sum(profit) AS total_profit,
       sum(prior) AS prior_year_sales, total_profit < 0 AS lost_money,
       prior_year_sales > 0 AND 10 * total_sales < 7 * prior_year_sales AS sales_dropped
FROM both_years
WHERE order_month <= (SELECT max(order_month) FROM sold)
GROUP BY order_month, region, category
HAVING lost_money OR sales_dropped
