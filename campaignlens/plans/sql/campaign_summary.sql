SELECT campaign_id, count(*)::BIGINT AS impacted, sum(is_interacted)::BIGINT AS interacted,
  sum(is_converted)::BIGINT AS converted, 100.0::DOUBLE * sum(is_converted) / count(*)::DOUBLE AS conversion_rate,
  sum(total_3csi_amount)::DECIMAL(38,3) AS total_amount, sum(total_3csi_transactions)::BIGINT AS transactions,
  CASE WHEN sum(total_3csi_transactions) > 0
       THEN sum(total_3csi_amount)::DOUBLE / sum(total_3csi_transactions)::DOUBLE ELSE 0.0 END AS avg_ticket
FROM campaign_conversion_corrected GROUP BY campaign_id
