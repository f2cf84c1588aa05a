WITH $typed
SELECT row_id, _load_id,
       CASE WHEN no_customer THEN 'rejected' WHEN id IS NULL OR bad_date THEN 'quarantine' ELSE 'approved' END AS route,
       id IS NULL AS bad_row_id, bad_date, no_customer,
       coalesce(regexp_full_match(sales, $decimal) AND try_cast(sales AS DOUBLE) < 0, false) AS negative_sale,
       coalesce(quantity_value = 0, false) AS zero_quantity
FROM typed
