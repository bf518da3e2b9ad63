SELECT * FROM stg_merchants
