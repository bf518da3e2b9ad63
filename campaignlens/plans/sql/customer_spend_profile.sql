SELECT customer_id, max(transaction_date) AS last_purchase_at,
  date_diff('day', CAST(max(transaction_date) AS DATE), DATE '2026-07-01')::INTEGER AS recency_days,
  count(*)::BIGINT AS purchases, sum(amount)::DECIMAL(38,3) AS total_amount,
  count(DISTINCT merchant_id)::BIGINT AS distinct_merchants
FROM fact_transaction
WHERE transaction_type = 'purchase' AND amount IS NOT NULL AND amount >= 0 AND customer_id IS NOT NULL
GROUP BY customer_id
