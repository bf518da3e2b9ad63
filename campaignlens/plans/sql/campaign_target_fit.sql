SELECT k.campaign_id, count(*) FILTER (f.fits)::BIGINT AS fitting,
  count(*) FILTER (f.fits AND f.is_converted = 1)::BIGINT AS fitting_converted,
  count(*) FILTER (NOT f.fits)::BIGINT AS other, count(*) FILTER (NOT f.fits AND f.is_converted = 1)::BIGINT AS other_converted
FROM (SELECT DISTINCT campaign_id FROM dim_campaign) k LEFT JOIN (
  SELECT x.campaign_id, x.is_converted, EXISTS (
    SELECT 1 FROM stg_cards c JOIN dim_campaign d ON d.target_product = c.card_type || '_card'
    WHERE c.customer_id = x.customer_id AND d.campaign_id = x.campaign_id AND c.status = 'active'
      AND c.created_at <= s.first_sent) AS fits
  FROM campaign_conversion_corrected x JOIN (
    SELECT campaign_id, customer_id, min(event_date) AS first_sent FROM x_events WHERE event_type = 'sent' GROUP BY ALL
  ) s USING (campaign_id, customer_id)
) f ON f.campaign_id = k.campaign_id
GROUP BY k.campaign_id
