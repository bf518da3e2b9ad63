SELECT k.campaign_id, count(b.again)::BIGINT AS converted, count(*) FILTER (b.again)::BIGINT AS repeat_buyers,
  CASE WHEN count(b.again) > 0 THEN count(*) FILTER (b.again)::DOUBLE / count(b.again) END AS repeat_share,
  k.end_date + INTERVAL 61 DAY <= TIMESTAMP '2026-07-01 00:00:00' AS window_complete
FROM (SELECT campaign_id, max(end_date) AS end_date FROM dim_campaign GROUP BY campaign_id) k LEFT JOIN (
  SELECT x.campaign_id, EXISTS (
    SELECT 1 FROM fact_transaction t WHERE t.customer_id = x.customer_id AND t.transaction_type = 'purchase'
      AND t.amount >= 0 AND t.transaction_date >= d.end_date + INTERVAL 1 DAY
      AND t.transaction_date < d.end_date + INTERVAL 61 DAY) AS again
  FROM campaign_conversion_corrected x
  JOIN (SELECT campaign_id, max(end_date) AS end_date FROM dim_campaign GROUP BY campaign_id) d USING (campaign_id)
  WHERE x.is_converted = 1
) b ON b.campaign_id = k.campaign_id
GROUP BY k.campaign_id, k.end_date
