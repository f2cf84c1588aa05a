SELECT order_date, ship_date, false AS is_new FROM dim_date
UNION ALL
SELECT *, true FROM (
    SELECT order_date, ship_date FROM silver_lines WHERE order_date IS NOT NULL
    EXCEPT
    SELECT order_date, ship_date FROM dim_date
)
