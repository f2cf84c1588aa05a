SELECT $measures FROM fact_sales
