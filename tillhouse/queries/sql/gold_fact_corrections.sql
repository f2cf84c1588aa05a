WITH $star,
keyed AS (
    SELECT s.*, c.customer_sk, p.product_sk, l.location_sk, d.date_sk
    FROM silver_lines s
    LEFT JOIN (SELECT customer_id, min(customer_sk) AS customer_sk FROM dim_customer GROUP BY ALL) c USING (customer_id)
    LEFT JOIN (SELECT product_id, min(product_sk) AS product_sk FROM dim_product GROUP BY ALL) p USING (product_id)
    LEFT JOIN (SELECT country, state, city, postal_code, min(location_sk) AS location_sk FROM dim_location GROUP BY ALL) l
        USING (country, state, city, postal_code)
    LEFT JOIN (SELECT order_date, ship_date, min(date_sk) AS date_sk FROM dim_date GROUP BY ALL) d
        ON d.order_date = s.order_date AND d.ship_date IS NOT DISTINCT FROM s.ship_date
    WHERE s.order_date IS NOT NULL
)
SELECT fact_sk,
       f.customer_id AS old_customer_id, s.customer_id AS new_customer_id,
       f.product_id AS old_product_id, s.product_id AS new_product_id,
       f.country AS old_country, s.country AS new_country,
       f.state AS old_state, s.state AS new_state,
       f.city AS old_city, s.city AS new_city,
       f.postal_code AS old_postal_code, s.postal_code AS new_postal_code,
       f.order_date AS old_order_date, s.order_date AS new_order_date,
       f.ship_date AS old_ship_date, s.ship_date AS new_ship_date,
       f.ship_mode AS old_ship_mode, s.ship_mode AS new_ship_mode,
       f.sales AS old_sales, s.sales AS new_sales,
       f.quantity AS old_quantity, s.quantity AS new_quantity,
       f.discount AS old_discount, s.discount AS new_discount,
       f.profit AS old_profit, s.profit AS new_profit
FROM star f JOIN keyed s USING (row_id)
WHERE (f.customer_sk, f.product_sk, f.location_sk, f.date_sk, f.ship_mode, f.sales, f.quantity, f.discount, f.profit)
      IS DISTINCT FROM
      (s.customer_sk, s.product_sk, s.location_sk, s.date_sk, s.ship_mode, s.sales, s.quantity, s.discount, s.profit)
