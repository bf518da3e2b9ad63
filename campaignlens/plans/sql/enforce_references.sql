SELECT * FROM fact_transaction t
WHERE t.customer_id IN (SELECT customer_id FROM dim_customer)
  AND t.card_id IN (SELECT card_id FROM stg_cards)
  AND t.merchant_id IN (SELECT merchant_id FROM dim_merchant)
