WITH folded AS (
    SELECT coalesce(nullif(trim(translate(
               regexp_replace(upper(COLUMNS(['state', 'city'])), '[\x{0300}-\x{036F}]', '', 'g'),
               'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN'), ' '), ''), 'UNKNOWN'),
           [bronze_raw.state, bronze_raw.city] AS spelling
    FROM bronze_raw
)
SELECT state, city, count(*) AS row_count, count(DISTINCT spelling) AS raw_spellings FROM folded GROUP BY ALL
