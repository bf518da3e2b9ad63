SELECT account_id, customer_id, status FROM stg_accounts a
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = a.customer_id)
