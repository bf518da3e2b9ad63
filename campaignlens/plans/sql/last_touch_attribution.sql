SELECT t.transaction_id, t.customer_id, t.amount, e.event_id, e.campaign_id, e.event_type, e.channel,
  date_diff('second', e.event_date, t.transaction_date)::DOUBLE / 3600.0 AS hours_since_contact
FROM fact_transaction t JOIN stg_campaign_events e ON e.customer_id = t.customer_id
  AND e.event_date <= TIMESTAMP '2026-07-01 00:00:00'
  AND e.event_date <= t.transaction_date AND t.transaction_date <= e.event_date + INTERVAL 21 DAY
WHERE t.transaction_type = 'purchase' AND t.amount >= 0
QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY e.event_date DESC, e.event_id) = 1
