WITH $typed,
bronze AS (SELECT id AS row_id, count(*) AS n FROM typed GROUP BY id)
SELECT b.row_id IS NOT NULL AS in_bronze, s.row_id IS NOT NULL AS in_silver, g.row_id IS NOT NULL AS in_gold,
       count(coalesce(b.row_id, s.row_id, g.row_id)) AS row_ids, coalesce(sum(n), 0)::BIGINT AS bronze_rows,
       coalesce(sum(s.sales), 0) AS silver_sales, coalesce(sum(g.sales), 0) AS gold_sales,
       count(*) FILTER (s.sales <> g.sales OR s.profit <> g.profit) AS amount_mismatches
FROM bronze b
FULL JOIN silver_lines s ON s.row_id = b.row_id
FULL JOIN fact_sales g ON g.row_id = coalesce(b.row_id, s.row_id)
GROUP BY ALL
