WITH $typed,
judged AS (
    SELECT *, row_number() OVER (ORDER BY _ingested_at, id, $raw_order) AS place,
           CASE WHEN no_customer THEN 'no_customer' WHEN id IS NULL THEN 'bad_row_id' WHEN bad_date THEN 'bad_date'
                WHEN length(trim(postal_code, ' ')) > 20 OR length(trim(product_name, ' ')) > 250
                  OR list_max([length(trim(x, ' ')) FOR x IN [customer_name, category, sub_category]]) > 150
                  OR list_max([length(trim(x, ' ')) FOR x IN [order_id, ship_mode, customer_id, segment, country, city,
                                                              state, region, product_id]]) > 50
                THEN 'too_long' END AS reason
    FROM typed
),
firsts AS (
    FROM judged WHERE reason IS NULL QUALIFY place = min(place) OVER (PARTITION BY order_id, product_id, customer_id)
),
loaded AS (SELECT id, min(place) AS loaded_place, min(_ingested_at) AS loaded_at FROM firsts GROUP BY id)
SELECT row_id, _load_id, reason,
       CASE WHEN place = loaded_place THEN 'loaded' WHEN reason IS NULL THEN 'duplicate'
            WHEN loaded_at > _ingested_at THEN 'released' WHEN reason = 'no_customer' THEN 'rejected'
            ELSE 'quarantine' END AS outcome
FROM judged LEFT JOIN loaded USING (id)
