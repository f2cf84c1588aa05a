WITH $typed, $all_sales, $kept, $cleaned
SELECT * FROM cleaned
