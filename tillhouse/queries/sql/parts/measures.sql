sum(sales) AS total_sales, sum(profit) AS total_profit, count(*) AS total_orders, $margin,
sum(sales)::DOUBLE / nullif(count(*), 0) AS avg_ticket
