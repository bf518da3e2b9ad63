SELECT e.campaign_id,
  count(DISTINCT CASE WHEN event_type = 'sent' THEN customer_id END)::BIGINT AS sent_customers,
  count(DISTINCT CASE WHEN event_type = 'opened' THEN customer_id END)::BIGINT AS opened_customers,
  count(DISTINCT CASE WHEN event_type = 'clicked' THEN customer_id END)::BIGINT AS clicked_customers,
  coalesce((SELECT sum(is_converted) FROM campaign_conversion_corrected x WHERE x.campaign_id = e.campaign_id), 0)::BIGINT
    AS converted_customers
FROM x_events e GROUP BY e.campaign_id
