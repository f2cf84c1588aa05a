SELECT (SELECT count(*) FROM silver_lines) AS silver_rows, count(*) AS discarded_rows,
       coalesce(sum(sales), 0) AS discarded_sales, coalesce(sum(profit), 0) AS discarded_profit,
       count(*) / nullif((SELECT count(*) FROM silver_lines), 0) AS discarded_share
FROM silver_lines
WHERE order_date IS NULL
