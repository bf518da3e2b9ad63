SELECT DISTINCT t.transaction_id, k.campaign_id, t.installments, t.transaction_type
FROM fact_transaction t JOIN dim_campaign k
  ON t.transaction_date >= CAST(k.start_date AS TIMESTAMP)
 AND t.transaction_date < CAST(k.end_date + INTERVAL 1 DAY AS TIMESTAMP)
