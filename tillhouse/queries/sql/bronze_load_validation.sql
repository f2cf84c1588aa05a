WITH $typed
SELECT count(*) AS total_rows, min(order_date) AS min_date_text, max(order_date) AS max_date_text,
       min(ordered) AS min_date, max(ordered) AS max_date,
       count(*) - count(order_id) AS null_order_id, count(*) - count(order_date) AS null_order_date,
       count(*) - count(customer_id) AS null_customer_id, count(*) - count(product_id) AS null_product_id,
       count(*) - count(sales) AS null_sales, count(*) - count(profit) AS null_profit
FROM typed
