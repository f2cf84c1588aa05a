WITH texts AS (
    SELECT order_date AS date_text, count(*) AS row_count,
           if(regexp_full_match(order_date, ' *[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} *') AND NOT contains(order_date, '/0000'),
              trim(order_date, ' '), NULL) AS readable
    FROM bronze_raw WHERE order_date IS NOT NULL GROUP BY order_date
)
SELECT date_text, row_count, try_strptime(readable, '%m/%d/%Y')::DATE AS month_first,
       try_strptime(readable, '%d/%m/%Y')::DATE AS day_first,
       CASE WHEN month_first IS NULL AND day_first IS NULL THEN 'unreadable' WHEN month_first IS NULL THEN 'day_first_only'
            WHEN day_first IS NULL THEN 'lost' WHEN month_first = day_first THEN 'same' ELSE 'swapped' END AS effect
FROM texts
