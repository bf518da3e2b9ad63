SELECT x.campaign_id, c.risk_segment, count(*)::BIGINT AS impacted, sum(x.is_converted)::BIGINT AS converted,
  100.0::DOUBLE * sum(x.is_converted) / count(*)::DOUBLE AS conversion_rate
FROM campaign_conversion_corrected x LEFT JOIN dim_customer c ON c.customer_id = x.customer_id
GROUP BY x.campaign_id, c.risk_segment
