WITH $star
SELECT grouping(order_year) = 0 AS by_year, grouping(order_quarter) = 0 AS by_quarter, grouping(region) = 0 AS by_region,
       grouping(category) = 0 AS by_category, order_year, order_quarter, region, category, $measures
FROM star
GROUP BY ROLLUP (order_year, order_quarter), CUBE (region, category)
HAVING count(*) > 0
