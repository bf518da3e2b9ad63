SELECT s.campaign_id, s.merchant_category, s.pre_transactions, s.pre_amount, s.during_transactions, s.during_amount,
  CASE WHEN s.pre_amount <> 0 AND n.during_days > 0 THEN
    (s.during_amount::DOUBLE / n.during_days) / (s.pre_amount::DOUBLE / n.pre_days) - 1 END AS growth
FROM (
  WITH during AS (SELECT DISTINCT campaign_id, unnest(range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM dim_campaign),
  pre AS (SELECT DISTINCT campaign_id, unnest(range(start_date - INTERVAL 21 DAY, start_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM dim_campaign),
  days AS (
    SELECT campaign_id, d, true AS is_during FROM during WHERE d < DATE '2026-07-01'
    UNION ALL SELECT campaign_id, d, false FROM (SELECT * FROM pre EXCEPT SELECT * FROM during) WHERE d < DATE '2026-07-01')
  SELECT y.campaign_id, t.merchant_category, count(*) FILTER (NOT y.is_during)::BIGINT AS pre_transactions,
    coalesce(sum(t.amount) FILTER (NOT y.is_during), 0)::DECIMAL(38,3) AS pre_amount,
    count(*) FILTER (y.is_during)::BIGINT AS during_transactions,
    coalesce(sum(t.amount) FILTER (y.is_during), 0)::DECIMAL(38,3) AS during_amount
  FROM days y JOIN fact_transaction t ON CAST(t.transaction_date AS DATE) = y.d
  JOIN campaign_conversion_corrected x ON x.campaign_id = y.campaign_id AND x.customer_id = t.customer_id
  WHERE t.transaction_type = 'purchase' AND t.amount >= 0
  GROUP BY y.campaign_id, t.merchant_category
) s JOIN (
  WITH during AS (SELECT DISTINCT campaign_id, unnest(range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d FROM dim_campaign),
  pre AS (SELECT DISTINCT campaign_id, unnest(range(start_date - INTERVAL 21 DAY, start_date::TIMESTAMP, INTERVAL 1 DAY))::DATE AS d FROM dim_campaign)
  SELECT campaign_id,
    (SELECT count(*) FROM during u WHERE u.campaign_id = k.campaign_id AND u.d < DATE '2026-07-01') AS during_days,
    (SELECT count(*) FROM (SELECT * FROM pre EXCEPT SELECT * FROM during) u
     WHERE u.campaign_id = k.campaign_id AND u.d < DATE '2026-07-01') AS pre_days
  FROM (SELECT DISTINCT campaign_id FROM dim_campaign) k
) n ON n.campaign_id = s.campaign_id
