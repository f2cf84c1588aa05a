WITH $typed,
deliveries AS (
    SELECT id, _ingested_at, row_number() OVER (PARTITION BY id ORDER BY _ingested_at, $raw_order) AS delivery,
           order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
           postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
    FROM typed WHERE id IS NOT NULL
)
SELECT id AS row_id, delivery::INTEGER AS delivery, column_name,
       lag(new_value) OVER (PARTITION BY id, column_name ORDER BY delivery) AS old_value, new_value,
       _ingested_at AS changed_at
FROM deliveries UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (COLUMNS(* EXCLUDE (id, _ingested_at, delivery))))
QUALIFY delivery > 1 AND old_value IS DISTINCT FROM new_value
