candidates AS (SELECT * FROM typed WHERE id IS NOT NULL)
