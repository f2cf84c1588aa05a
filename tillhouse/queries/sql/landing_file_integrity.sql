WITH header AS (
    SELECT 'row_id,order_id,order_date,ship_date,ship_mode,customer_id,customer_name,segment,country,city,state,'
           || 'postal_code,region,product_id,category,sub_category,product_name,sales,quantity,discount,profit'
),
files AS (
    SELECT source_file, count(line) AS total_lines,
           count(*) FILTER (line_no = 1 AND lower(regexp_replace(line, '^\x{FEFF}', '')) = (FROM header)) > 0 AS header_ok,
           count(*) FILTER (line_no > 1 AND $readable) AS readable_lines,
           count(*) FILTER (line_no > 1 AND NOT $readable) AS unreadable_lines,
           count(arrived_at) > 0 AS listed
    FROM landing_lines FULL JOIN landing_files USING (source_file)
    GROUP BY source_file
)
SELECT * EXCLUDE (listed),
       CASE WHEN total_lines = 0 THEN 'missing' WHEN NOT listed THEN 'unlisted' WHEN NOT header_ok THEN 'bad_header'
            WHEN readable_lines + unreadable_lines = 0 THEN 'no_data' WHEN unreadable_lines > 0 THEN 'damaged'
            ELSE 'ok' END AS status
FROM files
