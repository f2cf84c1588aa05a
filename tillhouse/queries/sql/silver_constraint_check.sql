WITH $typed,
limits (name, longest) AS (
    VALUES ('postal_code', 20), ('order_id', 50), ('customer_id', 50), ('product_id', 50), ('ship_mode', 50),
           ('segment', 50), ('country', 50), ('city', 50), ('state', 50), ('region', 50), ('customer_name', 150),
           ('category', 150), ('sub_category', 150), ('product_name', 250)
),
cells AS (UNPIVOT (SELECT * EXCLUDE (_ingested_at) FROM bronze_raw) ON COLUMNS(*) INTO NAME name VALUE text),
rules (rule, violations) AS (
    SELECT 'row_id_not_null', count(*) - count(id) FROM typed
    UNION ALL SELECT 'row_id_unique', count(id) - count(DISTINCT id) FROM typed
    UNION ALL SELECT 'row_id_new', count(*) FROM typed WHERE id IN (SELECT row_id FROM silver_lines)
    UNION ALL
    SELECT 'length_' || name, count(*) FILTER (length(trim(text, ' ')) > longest)
    FROM limits LEFT JOIN cells USING (name) GROUP BY name
)
SELECT *, violations = 0 AS passed FROM rules
