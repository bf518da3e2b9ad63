SELECT campaign_id, CAST(event_date AS DATE) AS day, event_type, count(*)::BIGINT AS events,
  count(DISTINCT customer_id)::BIGINT AS customers
FROM stg_campaign_events WHERE event_date IS NOT NULL GROUP BY ALL
