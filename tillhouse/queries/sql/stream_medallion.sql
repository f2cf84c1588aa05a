WITH $landed,
typed AS (SELECT *, $conversions FROM landed),
placed AS (SELECT *, row_number() OVER (ORDER BY _source_file, id, $raw_order) AS place FROM typed WHERE id IS NOT NULL),
firsts AS (FROM placed QUALIFY place = min(place) OVER (PARTITION BY order_id, product_id, customer_id)),
kept AS (FROM firsts QUALIFY place = min(place) OVER (PARTITION BY id)),
$cleaned
SELECT row_id, order_date, ship_date, sales, profit FROM cleaned WHERE order_date IS NOT NULL
