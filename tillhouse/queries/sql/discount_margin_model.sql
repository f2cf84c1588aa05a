WITH fitted AS (
    SELECT category, sub_category, count(*) AS line_count, count(DISTINCT discount) > 1 AS varies,
           regr_intercept(profit::DOUBLE / sales::DOUBLE, discount) AS a,
           regr_slope(profit::DOUBLE / sales::DOUBLE, discount) AS b
    FROM fact_sales JOIN dim_product USING (product_sk) WHERE sales > 0 GROUP BY ALL
)
SELECT category, sub_category, line_count, if(varies, if(abs(a) < 1e-6, 0, a), NULL) AS intercept,
       if(varies, if(abs(b) < 1e-6, 0, b), NULL) AS slope,
       if(intercept > 1e-6 AND slope < -1e-6, -intercept / slope, NULL) AS break_even_discount
FROM fitted
