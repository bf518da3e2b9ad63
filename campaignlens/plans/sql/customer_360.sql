SELECT c.customer_id, c.risk_segment, c.region,
  (SELECT count(*) FROM stg_accounts a WHERE a.customer_id = c.customer_id)::BIGINT AS accounts,
  (SELECT count(*) FROM stg_cards k WHERE k.customer_id = c.customer_id)::BIGINT AS cards,
  coalesce(p.purchases, 0)::BIGINT AS purchases, coalesce(p.total_amount, 0)::DECIMAL(38,3) AS total_amount,
  (SELECT count(DISTINCT campaign_id) FROM campaign_conversion_corrected x WHERE x.customer_id = c.customer_id)::BIGINT
    AS campaigns_impacted,
  (SELECT count(DISTINCT campaign_id) FROM campaign_conversion_corrected x WHERE x.customer_id = c.customer_id
     AND x.is_converted = 1)::BIGINT AS campaigns_converted
FROM dim_customer c LEFT JOIN (
  SELECT customer_id, count(*) AS purchases, sum(amount) AS total_amount FROM fact_transaction
  WHERE transaction_type = 'purchase' AND amount IS NOT NULL AND amount >= 0 GROUP BY 1) p
ON p.customer_id = c.customer_id
