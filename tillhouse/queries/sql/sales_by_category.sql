WITH $star
SELECT 'sub_category' AS level, category, sub_category, $measures FROM star GROUP BY category, sub_category
UNION ALL
SELECT 'category', category, NULL, $measures FROM star GROUP BY category
