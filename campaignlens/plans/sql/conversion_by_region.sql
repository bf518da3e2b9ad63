SELECT c.region,
  count(DISTINCT CASE WHEN m.is_impacted = 1 THEN m.customer_id END)::BIGINT AS impacted,
  count(DISTINCT CASE WHEN m.is_converted = 1 THEN m.customer_id END)::BIGINT AS converted,
  100.0::DOUBLE * count(DISTINCT CASE WHEN m.is_converted = 1 THEN m.customer_id END)
    / NULLIF(count(DISTINCT CASE WHEN m.is_impacted = 1 THEN m.customer_id END), 0)::DOUBLE AS conversion_rate
FROM mart_campaign_conversion m JOIN dim_customer c ON c.customer_id = m.customer_id
WHERE m.campaign_id = 'CMP2026053CSI'
GROUP BY c.region
