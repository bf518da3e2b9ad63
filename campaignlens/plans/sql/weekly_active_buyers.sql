SELECT w.week_start, w.buyers, w.transactions, coalesce(n.new_buyers, 0)::BIGINT AS new_buyers FROM (
  SELECT CAST(date_trunc('week', transaction_date) AS DATE) AS week_start, count(DISTINCT customer_id)::BIGINT AS buyers,
    count(*)::BIGINT AS transactions
  FROM fact_transaction WHERE transaction_type = 'purchase' AND customer_id IS NOT NULL GROUP BY 1) w
LEFT JOIN (
  SELECT CAST(date_trunc('week', first_at) AS DATE) AS week_start, count(*) AS new_buyers FROM (
    SELECT customer_id, min(transaction_date) AS first_at FROM fact_transaction
    WHERE transaction_type = 'purchase' AND customer_id IS NOT NULL GROUP BY 1) GROUP BY 1) n
ON n.week_start = w.week_start
