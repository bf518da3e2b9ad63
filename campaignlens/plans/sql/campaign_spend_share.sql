SELECT campaign_id, period_amount, impacted_amount,
  CAST(impacted_amount AS DOUBLE) / NULLIF(CAST(period_amount AS DOUBLE), 0) AS share
FROM (
  SELECT k.campaign_id,
    coalesce((SELECT sum(t.amount) FROM fact_transaction t WHERE t.transaction_type = 'purchase' AND t.installments = 3
      AND t.amount IS NOT NULL AND t.amount >= 0
      AND EXISTS (SELECT 1 FROM dim_campaign d WHERE d.campaign_id = k.campaign_id
        AND t.transaction_date >= CAST(d.start_date AS TIMESTAMP)
        AND t.transaction_date < CAST(d.end_date + INTERVAL 1 DAY AS TIMESTAMP))), 0)::DECIMAL(38,3) AS period_amount,
    coalesce((SELECT sum(total_3csi_amount) FROM campaign_conversion_corrected x
      WHERE x.campaign_id = k.campaign_id), 0)::DECIMAL(38,3) AS impacted_amount
  FROM (SELECT DISTINCT campaign_id FROM dim_campaign) k
)
