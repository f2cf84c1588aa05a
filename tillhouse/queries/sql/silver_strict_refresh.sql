WITH $typed,
candidates AS (
    SELECT * EXCLUDE (order_id, product_id, customer_id),
           coalesce(nullif(trim(COLUMNS(['order_id', 'product_id', 'customer_id']), ' '), ''), 'UNKNOWN')
    FROM typed
    WHERE id IS NOT NULL AND NOT bad_date AND NOT no_customer
),
$kept, $cleaned,
folded AS (
    SELECT * EXCLUDE (city, state),
           coalesce(nullif(trim(translate(regexp_replace(COLUMNS(['city', 'state']), '[\x{0300}-\x{036F}]', '', 'g'),
                                          'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN'), ' '), ''), 'UNKNOWN')
    FROM cleaned
)
SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
       postal_code, region, product_id, category, sub_category, product_name, sales, quantity, discount, profit
FROM folded
