WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM silver_lines
)
SELECT calendar_date, year(calendar_date)::INTEGER AS year, quarter(calendar_date)::INTEGER AS quarter,
       month(calendar_date)::INTEGER AS month, date_trunc('month', calendar_date)::DATE AS month_start,
       isodow(calendar_date)::INTEGER AS weekday,
       EXISTS (SELECT 1 FROM silver_lines WHERE order_date = calendar_date) AS has_orders
FROM days
