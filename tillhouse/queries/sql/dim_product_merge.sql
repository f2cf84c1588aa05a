WITH $merged_members
SELECT * FROM products
