landed AS (
    SELECT f[1] AS row_id, f[2] AS order_id, f[3] AS order_date, f[4] AS ship_date, f[5] AS ship_mode,
           f[6] AS customer_id, f[7] AS customer_name, f[8] AS segment, f[9] AS country, f[10] AS city,
           f[11] AS state, f[12] AS postal_code, f[13] AS region, f[14] AS product_id, f[15] AS category,
           f[16] AS sub_category, f[17] AS product_name, f[18] AS sales, f[19] AS quantity, f[20] AS discount,
           f[21] AS profit, TIMESTAMP '9999-12-31' AS _ingested_at, source_file AS _source_file, 'new' AS _load_id
    FROM (
        SELECT source_file,
               [nullif(if(starts_with(x, '"'), replace(x[2:-2], '""', '"'), x), '')
                FOR x IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
        FROM landing_lines
        WHERE line_no > 1 AND $readable
    )
)
