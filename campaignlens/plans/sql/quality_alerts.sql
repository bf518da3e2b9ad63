SELECT check_id, violations, 0::BIGINT AS threshold FROM (SELECT check_id::INTEGER AS check_id, check_name, violations::BIGINT AS violations FROM (
  SELECT 1 AS check_id, 'duplicate customer ids in dim_customer' AS check_name,
    (SELECT count(*) FROM (SELECT customer_id FROM dim_customer GROUP BY customer_id HAVING count(*) > 1)) AS violations
  UNION ALL SELECT 2, 'fact_transaction rows without customer_id',
    (SELECT count(*) FROM fact_transaction WHERE customer_id IS NULL)
  UNION ALL SELECT 3, 'fact_transaction rows with unknown customer',
    (SELECT count(*) FROM fact_transaction t WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = t.customer_id))
  UNION ALL SELECT 4, 'fact_transaction rows with negative amount',
    (SELECT count(*) FROM fact_transaction WHERE amount < 0)
  UNION ALL SELECT 5, 'fact_transaction rows dated after the run time',
    (SELECT count(*) FROM fact_transaction WHERE transaction_date > TIMESTAMP '2026-07-01 00:00:00')
  UNION ALL SELECT 6, 'duplicate event ids in fact_campaign_event',
    (SELECT count(*) FROM (SELECT event_id FROM fact_campaign_event GROUP BY event_id HAVING count(*) > 1))
  UNION ALL SELECT 7, 'unknown statuses in fact_transaction',
    (SELECT count(DISTINCT transaction_status) FROM fact_transaction
     WHERE transaction_status NOT IN ('approved', 'reversed', 'rejected', 'pending'))
)) WHERE violations > 0
