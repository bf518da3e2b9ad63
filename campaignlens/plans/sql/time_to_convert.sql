SELECT x.campaign_id, x.customer_id, s.first_sent_at, p.first_purchase_at,
  date_diff('microsecond', s.first_sent_at, p.first_purchase_at)::DOUBLE / 3600000000.0 AS hours_to_convert
FROM campaign_conversion_corrected x
LEFT JOIN (SELECT campaign_id, customer_id, min(event_date) AS first_sent_at FROM x_events
           WHERE event_type = 'sent' GROUP BY ALL) s USING (campaign_id, customer_id)
LEFT JOIN (SELECT campaign_id, customer_id, min(transaction_date) AS first_purchase_at FROM x_t GROUP BY ALL) p
  USING (campaign_id, customer_id)
WHERE x.is_converted = 1
