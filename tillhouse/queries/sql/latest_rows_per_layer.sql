SELECT 'bronze' AS layer,
       (row_number() OVER (ORDER BY _ingested_at DESC, row_id NULLS FIRST, order_id NULLS FIRST,
                                    customer_id NULLS FIRST, product_id NULLS FIRST))::INTEGER AS position,
       _ingested_at AS loaded_at, row_id, order_id, customer_id, product_id
FROM bronze_raw QUALIFY position <= 5
UNION ALL
SELECT 'silver', (row_number() OVER (ORDER BY _processed_at DESC, row_id))::INTEGER AS position,
       _processed_at, row_id::VARCHAR, order_id, customer_id, product_id
FROM silver_lines QUALIFY position <= 10
