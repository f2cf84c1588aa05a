if(regexp_full_match(row_id, ' *[+-]?[0-9]+ *'), try_cast(trim(row_id, ' ') AS BIGINT), NULL) AS id,
if(regexp_full_match(order_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') AND NOT contains(order_date, '/0000'),
   try_strptime(trim(order_date, ' '), '%m/%d/%Y')::DATE, NULL) AS ordered,
if(regexp_full_match(ship_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') AND NOT contains(ship_date, '/0000'),
   try_strptime(trim(ship_date, ' '), '%m/%d/%Y')::DATE, NULL) AS shipped,
if(regexp_full_match(sales, $decimal), try_cast(trim(sales, ' ') AS DECIMAL(18, 2)), NULL) AS sales_value,
if(regexp_full_match(quantity, ' *[+-]?[0-9]+ *'), try_cast(trim(quantity, ' ') AS INTEGER), NULL) AS quantity_value,
if(regexp_full_match(discount, $decimal), try_cast(trim(discount, ' ') AS DECIMAL(5, 2)), NULL) AS discount_value,
if(regexp_full_match(profit, $decimal), try_cast(trim(profit, ' ') AS DECIMAL(18, 2)), NULL) AS profit_value,
coalesce(trim(customer_id, ' '), '') = '' AS no_customer,
(coalesce(trim(order_date, ' '), '') <> '' AND ordered IS NULL)
    OR (coalesce(trim(ship_date, ' '), '') <> '' AND shipped IS NULL) AS bad_date
