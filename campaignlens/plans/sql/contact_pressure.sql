SELECT prior_sends, count(*)::BIGINT AS sends, count(DISTINCT customer_id)::BIGINT AS customers,
  count(*) FILTER (reacted)::BIGINT AS reactions, 100.0::DOUBLE * count(*) FILTER (reacted) / count(*) AS reaction_rate
FROM (
  SELECT s.customer_id,
    (SELECT count(DISTINCT p.event_id) FROM x_events p WHERE p.event_type = 'sent' AND p.customer_id = s.customer_id
       AND p.event_date >= s.event_date - INTERVAL 21 DAY AND p.event_date < s.event_date)::BIGINT AS prior_sends,
    EXISTS (SELECT 1 FROM x_events r WHERE r.event_type IN ('opened', 'clicked') AND r.customer_id = s.customer_id
       AND r.campaign_id = s.campaign_id AND r.event_date >= s.event_date
       AND r.event_date <= s.event_date + INTERVAL 21 DAY) AS reacted
  FROM (SELECT DISTINCT event_id, customer_id, campaign_id, event_date FROM x_events WHERE event_type = 'sent') s
)
GROUP BY prior_sends
