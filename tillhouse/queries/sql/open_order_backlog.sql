WITH pairs AS (
    SELECT order_date, ship_date, count(*) AS lines, sum(sales) AS amount
    FROM fact_sales JOIN dim_date USING (date_sk)
    WHERE ship_date IS NULL OR ship_date >= order_date GROUP BY ALL
),
days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date FROM pairs
)
SELECT calendar_date, sum(if(order_date = calendar_date, lines, 0))::BIGINT AS ordered_lines,
       sum(if(ship_date = calendar_date, lines, 0))::BIGINT AS shipped_lines,
       sum(if(ship_date <= calendar_date, 0, lines))::BIGINT AS open_lines,
       sum(if(ship_date <= calendar_date, 0, amount)) AS open_sales
FROM days JOIN pairs ON order_date <= calendar_date
GROUP BY calendar_date
