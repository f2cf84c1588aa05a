WITH $star
SELECT segment, $measures, sum(sales)::DOUBLE / nullif(sum(sum(sales)) OVER (), 0)::DOUBLE AS sales_share
FROM star
GROUP BY segment
