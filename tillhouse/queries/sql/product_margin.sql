SELECT product_id, category, sub_category, sum(sales) AS total_sales, sum(profit) AS total_profit, $margin,
       (sum(sum(profit)) OVER peers)::DOUBLE / nullif(sum(sum(sales)) OVER peers, 0)::DOUBLE AS group_margin,
       count(*) FILTER (profit < 0) AS loss_lines, sum(profit) < 0 AS loses_money
FROM fact_sales JOIN dim_product USING (product_sk)
GROUP BY product_id, category, sub_category
WINDOW peers AS (PARTITION BY category, sub_category)
