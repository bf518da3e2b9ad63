SELECT k.campaign_id, s.impacted, s.impacted_buyers, s.control, s.control_buyers,
  CASE WHEN s.impacted > 0 AND s.control > 0 AND s.control_buyers > 0
    THEN (s.impacted_buyers::DOUBLE / s.impacted::DOUBLE) / (s.control_buyers::DOUBLE / s.control::DOUBLE) END AS lift
FROM (SELECT DISTINCT campaign_id FROM dim_campaign) k, LATERAL (
  SELECT
    (SELECT count(*) FROM campaign_conversion_corrected x WHERE x.campaign_id = k.campaign_id)::BIGINT AS impacted,
    (SELECT count(*) FROM campaign_conversion_corrected x WHERE x.campaign_id = k.campaign_id
       AND x.is_converted = 1)::BIGINT AS impacted_buyers,
    (SELECT count(*) FROM dim_customer c WHERE c.customer_id NOT IN
       (SELECT customer_id FROM campaign_conversion_corrected x WHERE x.campaign_id = k.campaign_id))::BIGINT AS control,
    (SELECT count(*) FROM dim_customer c WHERE c.customer_id NOT IN
       (SELECT customer_id FROM campaign_conversion_corrected x WHERE x.campaign_id = k.campaign_id)
       AND EXISTS (SELECT 1 FROM fact_transaction t JOIN dim_campaign d ON d.campaign_id = k.campaign_id
         WHERE t.customer_id = c.customer_id
         AND t.transaction_type = 'purchase' AND t.installments = 3 AND t.amount IS NOT NULL AND t.amount >= 0
         AND t.transaction_date >= CAST(d.start_date AS TIMESTAMP)
         AND t.transaction_date < CAST(d.end_date + INTERVAL 1 DAY AS TIMESTAMP)))::BIGINT AS control_buyers
) s
