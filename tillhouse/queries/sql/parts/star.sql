star AS (
    SELECT *, year(order_date)::INTEGER AS order_year, quarter(order_date)::INTEGER AS order_quarter,
           date_trunc('month', order_date)::DATE AS order_month
    FROM fact_sales
    LEFT JOIN dim_customer USING (customer_sk)
    LEFT JOIN dim_product USING (product_sk)
    LEFT JOIN dim_location USING (location_sk)
    LEFT JOIN dim_date USING (date_sk)
)
