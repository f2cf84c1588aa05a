WITH lines AS (SELECT * FROM silver_lines WHERE order_date IS NOT NULL AND customer_id <> 'UNKNOWN'),
days AS (SELECT * FROM lines QUALIFY row_id = max(row_id) OVER (PARTITION BY customer_id, order_date)),
changes AS (
    SELECT * FROM days
    QUALIFY [customer_name, segment] IS DISTINCT FROM
            lag([customer_name, segment]) OVER (PARTITION BY customer_id ORDER BY order_date)
),
periods AS (
    SELECT customer_id, (row_number() OVER by_day)::INTEGER AS version, customer_name, segment,
           order_date AS valid_from, lead(order_date) OVER by_day AS valid_to
    FROM changes WINDOW by_day AS (PARTITION BY customer_id ORDER BY order_date)
)
SELECT p.*, valid_to IS NULL AS is_current, count(*) AS line_count, sum(sales) AS total_sales
FROM periods p
JOIN lines l ON l.customer_id = p.customer_id AND order_date >= valid_from AND (valid_to IS NULL OR order_date < valid_to)
GROUP BY ALL
