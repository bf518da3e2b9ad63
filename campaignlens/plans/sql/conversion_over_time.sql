, ends AS (
  SELECT campaign_id, least(TIMESTAMP '2026-07-01', max(end_date) + INTERVAL 1 DAY) AS stop FROM dim_campaign GROUP BY campaign_id
), firsts AS (
  SELECT campaign_id, customer_id, min(event_date) AS sent_at, any_value(stop) AS stop
  FROM x_events JOIN ends USING (campaign_id) WHERE event_type = 'sent' GROUP BY campaign_id, customer_id
  HAVING min(event_date) < any_value(stop)
), outcomes AS (
  SELECT f.*, (SELECT min(t.transaction_date) FROM x_t t WHERE t.campaign_id = f.campaign_id
    AND t.customer_id = f.customer_id AND t.transaction_date >= f.sent_at) AS bought_at FROM firsts f
), days AS (
  SELECT campaign_id, date_diff('second', sent_at, coalesce(bought_at, stop)) // 86400 AS day, bought_at IS NOT NULL AS won
  FROM outcomes
), grid AS (
  SELECT campaign_id, unnest(range(max(day) + 1)) AS day FROM days GROUP BY campaign_id
), counts AS (
  SELECT g.campaign_id, g.day, count(*) FILTER (d.day >= g.day) AS at_risk, count(*) FILTER (d.day = g.day AND won) AS converted,
    count(*) FILTER (d.day = g.day AND NOT won) AS undecided
  FROM grid g JOIN days d USING (campaign_id) GROUP BY g.campaign_id, g.day
)
SELECT campaign_id, day::INTEGER AS day, at_risk, converted, undecided,
  1 - product(1 - converted / at_risk) OVER (PARTITION BY campaign_id ORDER BY day) AS converted_share
FROM counts
