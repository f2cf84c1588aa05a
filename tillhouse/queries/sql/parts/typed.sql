typed AS (SELECT *, $conversions FROM bronze_raw)
