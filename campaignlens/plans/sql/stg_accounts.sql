SELECT * FROM stg_accounts
