SELECT h.risk_segment, count(*)::BIGINT AS impacted, sum(x.is_converted)::BIGINT AS converted,
  100.0::DOUBLE * sum(x.is_converted) / count(*)::DOUBLE AS conversion_rate
FROM campaign_conversion_corrected x
LEFT JOIN (SELECT campaign_id, customer_id, min(event_date) AS t FROM x_events
           WHERE event_type = 'sent' GROUP BY 1, 2) s
  ON s.campaign_id = x.campaign_id AND s.customer_id = x.customer_id
LEFT JOIN customer_history h ON h.customer_id = x.customer_id AND h.valid_from <= s.t
  AND (h.valid_to IS NULL OR s.t < h.valid_to)
WHERE x.campaign_id = 'CMP2026053CSI'
GROUP BY h.risk_segment
