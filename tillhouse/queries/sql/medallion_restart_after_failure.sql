WITH $typed, $all_sales, $kept, $cleaned
SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS facts, count(DISTINCT row_id) AS row_ids,
       sum(sales) AS total_sales, sum(profit) AS total_profit
FROM cleaned
WHERE order_date IS NOT NULL
GROUP BY order_month
