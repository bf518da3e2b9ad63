SELECT s.campaign_id, s.channel, count(*)::BIGINT AS sent_customers,
  count(*) FILTER (WHERE x.is_interacted = 1)::BIGINT AS interacted,
  count(*) FILTER (WHERE x.is_converted = 1)::BIGINT AS converted
FROM (SELECT DISTINCT campaign_id, channel, customer_id FROM x_events WHERE event_type = 'sent') s
LEFT JOIN campaign_conversion_corrected x ON x.campaign_id = s.campaign_id AND x.customer_id = s.customer_id
GROUP BY s.campaign_id, s.channel
