SELECT * FROM bronze_raw WHERE row_id IN ('1', '2', '3')
