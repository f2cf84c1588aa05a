cleaned AS (
    SELECT id AS row_id,
           coalesce(nullif(trim(order_id, ' '), ''), 'UNKNOWN') AS order_id,
           ordered AS order_date,
           shipped AS ship_date,
           coalesce(nullif(trim(COLUMNS(['ship_mode', 'customer_id', 'customer_name']), ' '), ''), 'UNKNOWN'),
           upper(coalesce(nullif(trim(COLUMNS(['segment', 'country', 'city', 'state']), ' '), ''), 'UNKNOWN')),
           coalesce(nullif(trim(postal_code, ' '), ''), 'UNKNOWN') AS postal_code,
           upper(coalesce(nullif(trim(region, ' '), ''), 'UNKNOWN')) AS region,
           coalesce(nullif(trim(product_id, ' '), ''), 'UNKNOWN') AS product_id,
           upper(coalesce(nullif(trim(COLUMNS(['category', 'sub_category']), ' '), ''), 'UNKNOWN')),
           coalesce(nullif(trim(product_name, ' '), ''), 'UNKNOWN') AS product_name,
           coalesce(sales_value, 0)::DECIMAL(18, 2) AS sales,
           coalesce(quantity_value, 0) AS quantity,
           coalesce(discount_value, 0)::DECIMAL(5, 2) AS discount,
           coalesce(profit_value, 0)::DECIMAL(18, 2) AS profit
    FROM kept
)
