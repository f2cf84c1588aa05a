WITH $typed,
deliveries AS (
    SELECT * FROM typed
    WHERE EXISTS (SELECT 1 FROM silver_lines s WHERE s.row_id = id AND _ingested_at <= s._processed_at)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at, $raw_order) = 1
)
SELECT s.row_id, s.order_date AS old_order_date, coalesce(ordered, s.order_date) AS new_order_date,
       s.ship_date AS old_ship_date, coalesce(shipped, s.ship_date) AS new_ship_date
FROM silver_lines s JOIN deliveries ON id = s.row_id
WHERE old_order_date IS DISTINCT FROM new_order_date OR old_ship_date IS DISTINCT FROM new_ship_date
