SELECT isodow(order_date)::INTEGER AS weekday, sum(sales) AS total_sales, sum(profit) AS total_profit,
       count(*) AS total_orders, count(DISTINCT order_date) AS trading_days,
       sum(sales)::DOUBLE / count(DISTINCT order_date) AS avg_daily_sales
FROM fact_sales JOIN dim_date USING (date_sk)
GROUP BY ALL
