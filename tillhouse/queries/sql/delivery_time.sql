WITH $star,
timed AS (
    SELECT ship_mode, region, ship_date, order_date, if(ship_date >= order_date, ship_date - order_date, NULL)::INTEGER AS n
    FROM star WHERE order_date IS NOT NULL
)
SELECT ship_mode, region, count(*) FILTER (ship_date IS NULL) AS open_lines,
       count(*) FILTER (ship_date < order_date) AS negative_lines, count(n) AS shipped_lines, avg(n) AS avg_days,
       list(n ORDER BY n NULLS LAST)[(count(n) + 1) // 2] AS median_days,
       list(n ORDER BY n NULLS LAST)[(9 * count(n) + 9) // 10] AS p90_days, max(n) AS max_days
FROM timed
GROUP BY ship_mode, region
