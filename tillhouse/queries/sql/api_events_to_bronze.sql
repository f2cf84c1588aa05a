WITH events AS (SELECT source_file, if(json_valid(body), body, NULL) -> 'sale' AS sale FROM api_lines)
SELECT sale ->> 'row_id' AS row_id,
       sale ->> 'order_id' AS order_id,
       sale ->> 'order_date' AS order_date,
       sale ->> 'ship_date' AS ship_date,
       sale ->> 'ship_mode' AS ship_mode,
       sale ->> 'customer_id' AS customer_id,
       sale ->> 'customer_name' AS customer_name,
       sale ->> 'segment' AS segment,
       sale ->> 'country' AS country,
       sale ->> 'city' AS city,
       sale ->> 'state' AS state,
       sale ->> 'postal_code' AS postal_code,
       sale ->> 'region' AS region,
       sale ->> 'product_id' AS product_id,
       sale ->> 'category' AS category,
       sale ->> 'sub_category' AS sub_category,
       sale ->> 'product_name' AS product_name,
       sale ->> 'sales' AS sales,
       sale ->> 'quantity' AS quantity,
       sale ->> 'discount' AS discount,
       sale ->> 'profit' AS profit,
       source_file AS _source_file
FROM events WHERE json_type(sale) = 'OBJECT'
