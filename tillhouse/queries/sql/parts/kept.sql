kept AS (
    SELECT * FROM (
        SELECT * FROM candidates
        QUALIFY row_number() OVER (PARTITION BY order_id, product_id, customer_id ORDER BY id, _ingested_at, $raw_order) = 1
    )
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at, $raw_order) = 1
)
