, x_stg AS (
  SELECT * FROM stg_campaign_events WHERE event_date <= TIMESTAMP '2026-07-01 00:00:00'
), steps AS (
  SELECT s.*, (SELECT min(o.event_date) FROM x_stg o WHERE o.campaign_id = s.campaign_id AND o.customer_id = s.customer_id
    AND o.event_type = 'opened' AND o.event_date >= s.event_date AND o.event_date <= s.event_date + INTERVAL 21 DAY) AS opened_at
  FROM (SELECT * FROM x_stg WHERE event_type = 'sent') s
), steps2 AS (
  SELECT s.*, (SELECT min(o.event_date) FROM x_stg o WHERE o.campaign_id = s.campaign_id AND o.customer_id = s.customer_id
    AND o.event_type = 'clicked' AND o.event_date >= s.opened_at AND o.event_date <= s.event_date + INTERVAL 21 DAY) AS clicked_at
  FROM steps s
), steps3 AS (
  SELECT s.*, (SELECT min(t.transaction_date) FROM x_t t WHERE t.campaign_id = s.campaign_id AND t.customer_id = s.customer_id
    AND t.transaction_date >= s.clicked_at AND t.transaction_date <= s.event_date + INTERVAL 21 DAY) AS bought_at
  FROM steps2 s
)
SELECT event_id, campaign_id, customer_id, event_date AS sent_at, opened_at, clicked_at, bought_at,
  CASE WHEN bought_at IS NOT NULL THEN 'bought' WHEN clicked_at IS NOT NULL THEN 'clicked'
       WHEN opened_at IS NOT NULL THEN 'opened' ELSE 'sent' END AS last_step
FROM steps3
