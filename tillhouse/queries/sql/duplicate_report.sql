SELECT order_id, product_id, customer_id, count(*) AS occurrences FROM bronze_raw GROUP BY ALL HAVING occurrences > 1
