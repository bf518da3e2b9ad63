SELECT c.region AS customer_region, m.region AS merchant_region, count(*)::BIGINT AS transactions,
  sum(t.amount)::DECIMAL(38,3) AS total_amount
FROM fact_transaction t JOIN dim_customer c ON c.customer_id = t.customer_id
JOIN dim_merchant m ON m.merchant_id = t.merchant_id
WHERE t.transaction_type = 'purchase' AND t.amount IS NOT NULL GROUP BY ALL
