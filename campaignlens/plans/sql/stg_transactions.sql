SELECT * FROM stg_transactions
