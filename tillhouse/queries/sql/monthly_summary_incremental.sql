SELECT date_trunc('month', order_date)::DATE AS order_month, region, count(*) AS line_count,
       sum(sales) AS total_sales, sum(profit) AS total_profit,
       max(max(_processed_at)) OVER (PARTITION BY order_month) >= TIMESTAMP '2024-11-01' AS rewritten
FROM silver_lines
WHERE order_date IS NOT NULL
GROUP BY order_month, region
