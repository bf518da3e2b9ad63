, made AS (
  SELECT date_trunc('month', transaction_date)::DATE AS bought, installments AS n, sum(amount) AS amount FROM fact_transaction
  WHERE transaction_type = 'purchase' AND installments >= 2 AND amount >= 0 AND transaction_date < TIMESTAMP '2026-07-01'
  GROUP BY 1, 2
), months AS (
  SELECT unnest(generate_series((SELECT min(bought) FROM made), DATE '2026-06-01', INTERVAL 1 MONTH))::DATE AS month
), parts AS (
  SELECT month, n, amount, date_diff('month', bought, month) AS paid FROM made JOIN months ON bought <= month
)
SELECT month, n AS installments, coalesce(sum(amount) FILTER (paid = 0), 0)::DECIMAL(38,3) AS new_amount,
  coalesce(sum(amount) FILTER (paid > 0), 0)::DOUBLE / n AS due_amount, sum(amount * (n - paid))::DOUBLE / n AS owed_amount
FROM parts WHERE paid <= n GROUP BY month, n
