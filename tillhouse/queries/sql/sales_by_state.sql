WITH $star
SELECT country, state, $measures FROM star GROUP BY country, state
