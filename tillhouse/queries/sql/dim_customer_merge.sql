WITH $merged_members
SELECT * FROM customers
