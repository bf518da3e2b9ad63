SELECT k.card_id, k.account_id, k.customer_id,
  CASE WHEN a.account_id IS NULL THEN 'missing_account' ELSE 'owner_mismatch' END AS problem
FROM stg_cards k LEFT JOIN stg_accounts a ON a.account_id = k.account_id
WHERE a.account_id IS NULL OR a.customer_id <> k.customer_id
