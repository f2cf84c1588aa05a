row_id NULLS FIRST, order_id NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST, ship_mode NULLS FIRST,
customer_id NULLS FIRST, customer_name NULLS FIRST, segment NULLS FIRST, country NULLS FIRST, city NULLS FIRST,
state NULLS FIRST, postal_code NULLS FIRST, region NULLS FIRST, product_id NULLS FIRST, category NULLS FIRST,
sub_category NULLS FIRST, product_name NULLS FIRST, sales NULLS FIRST, quantity NULLS FIRST, discount NULLS FIRST,
profit NULLS FIRST, _source_file, _load_id
