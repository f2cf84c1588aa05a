WITH $typed,
own AS (
    SELECT id, min(_load_id) AS _load_id FROM typed WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT _load_id) = 1
),
loads AS (SELECT _load_id, count(*) AS bronze_rows FROM bronze_raw GROUP BY _load_id)
SELECT _load_id, bronze_rows, count(id) AS own_ids, count(s.row_id) AS silver_rows,
       coalesce(sum(s.sales), 0) AS silver_sales, count(g.row_id) AS gold_rows, coalesce(sum(g.sales), 0) AS gold_sales
FROM loads
LEFT JOIN own USING (_load_id)
LEFT JOIN silver_lines s ON s.row_id = id
LEFT JOIN fact_sales g ON g.row_id = id
GROUP BY _load_id, bronze_rows
