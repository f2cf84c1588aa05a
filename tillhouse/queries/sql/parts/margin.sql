sum(profit)::DOUBLE / nullif(sum(sales), 0)::DOUBLE AS margin
