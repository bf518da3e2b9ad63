SELECT t.transaction_id, t.card_id, t.customer_id, k.customer_id AS card_customer_id, t.transaction_date,
  k.created_at AS card_created_at,
  CASE WHEN k.customer_id <> t.customer_id THEN 'owner_mismatch' ELSE 'before_card_created' END AS issue
FROM fact_transaction t JOIN stg_cards k ON k.card_id = t.card_id
WHERE k.customer_id <> t.customer_id OR (k.created_at IS NOT NULL AND t.transaction_date < k.created_at)
