WITH $landed,
typed AS (SELECT *, $conversions FROM (FROM bronze_raw UNION ALL FROM landed)),
$new_sales, $kept, $cleaned
SELECT row_id, order_date, ship_date, sales, profit
FROM (FROM cleaned UNION ALL BY NAME FROM silver_lines)
WHERE order_date IS NOT NULL AND row_id NOT IN (SELECT row_id FROM fact_sales)
