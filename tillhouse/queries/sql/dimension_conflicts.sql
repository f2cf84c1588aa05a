WITH cells AS (
    UNPIVOT (SELECT 'customer' AS dimension, customer_id AS member_id, customer_name, segment FROM silver_lines)
    ON customer_name, segment INTO NAME attribute VALUE text
),
product_cells AS (
    UNPIVOT (SELECT 'product' AS dimension, product_id AS member_id, category, sub_category, product_name FROM silver_lines)
    ON category, sub_category, product_name INTO NAME attribute VALUE text
),
variants AS (SELECT *, count(*) AS n FROM (FROM cells UNION ALL FROM product_cells) GROUP BY ALL)
SELECT dimension, member_id, attribute, count(*) AS variants, max(text) AS chosen_value,
       first(text ORDER BY n DESC, text DESC) AS common_value, (sum(n) - arg_max(n, text))::BIGINT AS overruled_rows
FROM variants
GROUP BY ALL
HAVING count(*) > 1
