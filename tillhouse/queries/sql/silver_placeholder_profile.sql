WITH flags AS (
    SELECT sales AS amount,
           COLUMNS(* EXCLUDE (row_id, order_date, ship_date, sales, quantity, discount, profit, _processed_at))
               = 'UNKNOWN',
           COLUMNS(['order_date', 'ship_date']) IS NULL,
           COLUMNS(['sales', 'quantity', 'discount', 'profit']) = 0
    FROM silver_lines
),
cells AS (UNPIVOT flags ON COLUMNS(* EXCLUDE (amount)) INTO NAME column_name VALUE missing),
names AS (SELECT column_name FROM (DESCRIBE silver_lines) WHERE column_name NOT IN ('row_id', '_processed_at'))
SELECT column_name, count(*) FILTER (missing) AS placeholder_rows,
       placeholder_rows / nullif(count(missing), 0) AS row_share,
       coalesce(sum(amount) FILTER (missing), 0) AS affected_sales
FROM names LEFT JOIN cells USING (column_name)
GROUP BY column_name
