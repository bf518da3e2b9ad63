SELECT m.merchant_name, sum(t.amount)::DECIMAL(38,3) AS total_amount, count(*)::BIGINT AS num_transactions,
  sum(t.amount)::DOUBLE / count(t.amount)::DOUBLE AS avg_ticket
FROM fact_transaction t JOIN dim_merchant m ON m.merchant_id = t.merchant_id
WHERE t.transaction_date BETWEEN TIMESTAMP '2026-05-05 00:00:00' AND TIMESTAMP '2026-05-25 00:00:00'
  AND t.installments = 3 AND t.transaction_status = 'approved'
GROUP BY m.merchant_name
ORDER BY total_amount DESC NULLS LAST, m.merchant_name ASC NULLS LAST
LIMIT 10
