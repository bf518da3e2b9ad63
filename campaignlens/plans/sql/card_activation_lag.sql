SELECT card_type, date_trunc('month', created_at)::DATE AS created_month, count(*)::BIGINT AS cards,
  count(lag_days)::BIGINT AS activated, avg(lag_days) AS avg_lag_days, median(lag_days) AS median_lag_days,
  coalesce(date_trunc('month', created_at)::DATE >=
    (SELECT date_trunc('month', min(transaction_date))::DATE FROM fact_transaction), false) AS fully_observed
FROM (
  SELECT c.card_id, c.card_type, c.created_at,
    date_diff('second', c.created_at, min(t.transaction_date))::DOUBLE / 86400.0 AS lag_days
  FROM stg_cards c LEFT JOIN fact_transaction t ON t.card_id = c.card_id AND t.transaction_date >= c.created_at
  WHERE c.created_at IS NOT NULL
  GROUP BY c.card_id, c.card_type, c.created_at)
GROUP BY card_type, created_month
