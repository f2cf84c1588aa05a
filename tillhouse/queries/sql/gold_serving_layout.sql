WITH $star,
selected AS (
    SELECT 'all' AS selection, * FROM star
    UNION ALL SELECT 'quarter', * FROM star WHERE order_year = 2023 AND order_quarter = 4
    UNION ALL SELECT 'regions', * FROM star WHERE region IN ('SOUTH', 'EAST')
    UNION ALL SELECT 'mixed', * FROM star
    WHERE order_year IN (2022, 2024) AND order_quarter IN (1, 3)
      AND region IN ('NORTH', 'WEST') AND category IN ('WORKSHOP', 'DEVICES')
)
SELECT selection, order_month, $measures FROM selected GROUP BY selection, order_month
