WITH $star,
series AS (
    SELECT unnest(generate_series(min(order_month), max(order_month), INTERVAL 1 MONTH))::DATE AS order_month FROM star
),
months AS (
    SELECT order_month, coalesce(sum(sales), 0) AS total FROM series LEFT JOIN star USING (order_month) GROUP BY ALL
)
SELECT m.order_month, m.total AS total_sales,
       (SELECT sum(total) FROM months e WHERE e.order_month BETWEEN date_trunc('year', m.order_month) AND m.order_month)
           AS ytd_sales,
       p.total AS prior_month_sales, y.total AS prior_year_sales,
       (m.total - p.total)::DOUBLE / nullif(p.total, 0)::DOUBLE AS month_growth,
       (m.total - y.total)::DOUBLE / nullif(y.total, 0)::DOUBLE AS year_growth
FROM months m
LEFT JOIN months p ON p.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months y ON y.order_month = m.order_month - INTERVAL 12 MONTH
