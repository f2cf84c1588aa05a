WITH $landed,
typed AS (SELECT *, $conversions FROM landed),
$all_sales, $kept, $cleaned,
described AS (
    SELECT * REPLACE (max(category) OVER (PARTITION BY product_id) AS category,
                      max(segment) OVER (PARTITION BY customer_id) AS segment)
    FROM cleaned
),
labelled AS (
    SELECT unnest(['kpi', 'month', 'category', 'segment', 'state', 'top_product']) AS visual,
           unnest([NULL, strftime(order_date, '%Y-%m'), category, segment, state, product_id]) AS label, sales, profit
    FROM described WHERE order_date IS NOT NULL
)
SELECT visual, label, sum(sales) AS total_sales, sum(profit) AS total_profit, count(*) AS total_orders
FROM labelled GROUP BY visual, label
QUALIFY visual <> 'top_product' OR row_number() OVER (PARTITION BY visual ORDER BY total_sales DESC, label) <= 10
