WITH $typed
SELECT id AS row_id, order_date AS date_text,
       row_number() OVER (ORDER BY id, typed.order_date NULLS FIRST)::INTEGER AS position, ordered AS order_date
FROM typed
WHERE id IS NOT NULL
QUALIFY position <= 20
