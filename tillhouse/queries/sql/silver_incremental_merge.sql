WITH $typed, $new_sales, $kept, $cleaned
SELECT * EXCLUDE (_processed_at), false AS is_new FROM silver_lines
UNION ALL
SELECT *, true FROM cleaned
