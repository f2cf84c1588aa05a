WITH $merged_members
SELECT * FROM places
