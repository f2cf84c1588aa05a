WITH uses AS (
    SELECT unnest(['customer', 'product', 'location', 'date']) AS dimension,
           unnest([customer_sk, product_sk, location_sk, date_sk]) AS sk, sales
    FROM fact_sales
),
members (dimension, sk) AS (
    SELECT 'customer', customer_sk FROM dim_customer UNION ALL SELECT 'product', product_sk FROM dim_product
    UNION ALL SELECT 'location', location_sk FROM dim_location UNION ALL SELECT 'date', date_sk FROM dim_date
),
orphans AS (FROM uses ANTI JOIN members USING (dimension, sk)),
unused AS (FROM members ANTI JOIN uses USING (dimension, sk)),
names AS (SELECT unnest(['customer', 'product', 'location', 'date']) AS dimension)
SELECT dimension, count(sk) AS orphan_facts, count(DISTINCT sk) AS orphan_keys, coalesce(sum(sales), 0) AS orphan_sales,
       (SELECT count(*) FROM unused WHERE unused.dimension = names.dimension) AS unused_members, count(sk) = 0 AS passed
FROM names LEFT JOIN orphans USING (dimension)
GROUP BY dimension
