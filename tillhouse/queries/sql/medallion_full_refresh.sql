WITH $landed,
typed AS (
    SELECT *, $conversions
    FROM (FROM bronze_raw UNION ALL FROM landed ANTI JOIN bronze_raw USING (row_id))
),
$all_sales, $kept, $cleaned
SELECT row_id, customer_id, product_id, order_date, ship_date, sales, profit FROM cleaned WHERE order_date IS NOT NULL
