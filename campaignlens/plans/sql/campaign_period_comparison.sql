SELECT k.campaign_id, p.period,
  count(DISTINCT t.customer_id)::BIGINT AS buyers, count(t.customer_id)::BIGINT AS transactions,
  coalesce(sum(t.amount), 0)::DECIMAL(38,3) AS total_amount,
  CASE WHEN count(t.customer_id) > 0 THEN sum(t.amount)::DOUBLE / count(t.customer_id)::DOUBLE ELSE 0.0 END AS avg_ticket
FROM (SELECT DISTINCT campaign_id FROM dim_campaign) k
CROSS JOIN (SELECT unnest(['pre', 'during', 'post']) AS period) p
LEFT JOIN (
  SELECT x.campaign_id, f.customer_id, f.transaction_date, f.amount
  FROM campaign_conversion_corrected x JOIN fact_transaction f ON f.customer_id = x.customer_id
  WHERE f.transaction_type = 'purchase' AND f.amount IS NOT NULL AND f.amount >= 0
) t ON t.campaign_id = k.campaign_id AND EXISTS (
  SELECT 1 FROM dim_campaign d WHERE d.campaign_id = k.campaign_id AND (
     (p.period = 'pre' AND t.transaction_date >= CAST(d.start_date - INTERVAL 21 DAY AS TIMESTAMP)
        AND t.transaction_date < CAST(d.start_date AS TIMESTAMP))
  OR (p.period = 'during' AND t.transaction_date >= CAST(d.start_date AS TIMESTAMP)
        AND t.transaction_date < CAST(d.end_date + INTERVAL 1 DAY AS TIMESTAMP))
  OR (p.period = 'post' AND t.transaction_date >= CAST(d.end_date + INTERVAL 1 DAY AS TIMESTAMP)
        AND t.transaction_date < CAST(d.end_date + INTERVAL 22 DAY AS TIMESTAMP))))
GROUP BY k.campaign_id, p.period
