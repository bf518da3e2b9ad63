SELECT merchant_id, CAST(transaction_date AS DATE) AS day, count(*)::BIGINT AS transactions,
  sum(amount)::DECIMAL(38,3) AS total_amount
FROM fact_transaction WHERE transaction_type = 'purchase' AND merchant_id IS NOT NULL GROUP BY ALL
