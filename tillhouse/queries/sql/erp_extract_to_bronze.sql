SELECT l_orderkey::VARCHAR AS order_id, strftime(o_orderdate, '%-m/%-d/%Y') AS order_date,
       strftime(l_shipdate, '%-m/%-d/%Y') AS ship_date, NULL::VARCHAR AS ship_mode, o_custkey::VARCHAR AS customer_id,
       c_name AS customer_name, c_mktsegment AS segment, n_name AS country, NULL::VARCHAR AS city,
       NULL::VARCHAR AS state, NULL::VARCHAR AS postal_code, r_name AS region, l_partkey::VARCHAR AS product_id,
       p_type AS category, p_brand AS sub_category, p_name AS product_name,
       try_cast(l_extendedprice::VARCHAR AS DECIMAL(38, 2))::VARCHAR AS sales,
       try_cast(l_quantity::VARCHAR AS DECIMAL(38, 0))::VARCHAR AS quantity,
       try_cast(l_discount::VARCHAR AS DECIMAL(38, 2))::VARCHAR AS discount, NULL::VARCHAR AS profit
FROM lineitem
LEFT JOIN orders ON o_orderkey = l_orderkey
LEFT JOIN customer ON c_custkey = o_custkey
LEFT JOIN nation ON n_nationkey = c_nationkey
LEFT JOIN region ON r_regionkey = n_regionkey
LEFT JOIN part ON p_partkey = l_partkey
