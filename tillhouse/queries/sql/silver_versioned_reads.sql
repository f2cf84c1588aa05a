WITH versions AS (SELECT DISTINCT year(_processed_at)::INTEGER AS version_year FROM silver_lines)
SELECT version_year, year(order_date)::INTEGER AS order_year, count(*) AS row_count, sum(sales) AS total_sales,
       count(*) FILTER (year(_processed_at) = version_year) AS added_rows,
       coalesce(sum(sales) FILTER (year(_processed_at) = version_year), 0) AS added_sales
FROM versions JOIN silver_lines ON year(_processed_at) <= version_year
GROUP BY version_year, order_year
