WITH real_orders AS (
    SELECT min(order_date) AS first_date, count(*) AS lines, sum(sales) AS amount
    FROM silver_lines WHERE order_date IS NOT NULL AND order_id <> 'UNKNOWN' GROUP BY order_id
)
SELECT date_trunc('month', first_date)::DATE AS order_month, count(*) AS order_count, sum(lines)::BIGINT AS line_count,
       sum(amount) AS total_sales, avg(amount) AS ticket_per_order, sum(amount)::DOUBLE / sum(lines) AS ticket_per_line,
       max(amount) AS largest_order
FROM real_orders
GROUP BY order_month
