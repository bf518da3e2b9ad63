SELECT 100.0::DOUBLE * count(DISTINCT CASE WHEN is_converted = 1 THEN customer_id END)
  / NULLIF(count(DISTINCT CASE WHEN is_impacted = 1 THEN customer_id END), 0)::DOUBLE AS conversion_rate
FROM mart_campaign_conversion WHERE campaign_id = 'CMP2026053CSI'
