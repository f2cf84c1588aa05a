WITH $typed,
latest AS (
    SELECT id, _ingested_at, shipped, sales_value, profit_value FROM typed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY _ingested_at DESC, $raw_order) = 1
)
SELECT s.row_id, coalesce(shipped, s.ship_date) AS ship_date, coalesce(sales_value, s.sales) AS sales,
       coalesce(profit_value, s.profit) AS profit,
       CASE WHEN coalesce(shipped, s.ship_date) IS DISTINCT FROM s.ship_date OR sales_value <> s.sales
                 OR profit_value <> s.profit THEN 'updated' ELSE 'unchanged' END AS action
FROM silver_lines s LEFT JOIN latest ON id = s.row_id AND _ingested_at > _processed_at
UNION ALL
SELECT id, shipped, coalesce(sales_value, 0), coalesce(profit_value, 0), 'inserted'
FROM latest WHERE id NOT IN (SELECT row_id FROM silver_lines)
