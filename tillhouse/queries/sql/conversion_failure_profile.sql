WITH $typed,
cells AS (
    SELECT unnest(['row_id', 'order_date', 'ship_date', 'sales', 'quantity', 'discount', 'profit']) AS column_name,
           unnest([row_id, order_date, ship_date, sales, quantity, discount, profit]) AS text,
           unnest([id IS NOT NULL, ordered IS NOT NULL, shipped IS NOT NULL, sales_value IS NOT NULL,
                   quantity_value IS NOT NULL, discount_value IS NOT NULL, profit_value IS NOT NULL]) AS converts
    FROM typed
),
failures AS (SELECT column_name, text, count(*) AS n FROM cells WHERE trim(text, ' ') <> '' AND NOT converts GROUP BY ALL),
names AS (SELECT unnest(['row_id', 'order_date', 'ship_date', 'sales', 'quantity', 'discount', 'profit']) AS column_name)
SELECT column_name, count(converts) - count(text) AS nulls, count(*) FILTER (trim(text, ' ') = '') AS blanks,
       count(*) FILTER (converts) AS converted, count(*) FILTER (trim(text, ' ') <> '' AND NOT converts) AS failed,
       (SELECT first(f.text ORDER BY n DESC, f.text) FROM failures f WHERE f.column_name = names.column_name)
           AS top_failed_value
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
