SELECT installments, count(*)::BIGINT AS transactions, sum(amount)::DECIMAL(38,3) AS total_amount,
  sum(amount)::DOUBLE / NULLIF(sum(sum(amount)) OVER (), 0)::DOUBLE AS share
FROM fact_transaction WHERE transaction_type = 'purchase' AND amount IS NOT NULL GROUP BY installments
