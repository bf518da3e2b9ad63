SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, merchant_category,
  count(*)::BIGINT AS transactions, sum(amount)::DECIMAL(38,3) AS total_amount,
  count(DISTINCT customer_id)::BIGINT AS buyers
FROM fact_transaction WHERE transaction_type = 'purchase' AND amount IS NOT NULL GROUP BY ALL
