WITH $star
SELECT row_id, customer_id, customer_name, segment, product_id, category, sub_category, product_name, country, state,
       city, postal_code, region, order_date, ship_date, order_year, order_quarter,
       month(order_date)::INTEGER AS order_month, (ship_date - order_date)::INTEGER AS delivery_days,
       ship_mode, sales, quantity, discount, profit
FROM star
