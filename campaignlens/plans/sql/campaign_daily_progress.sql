SELECT * FROM (
  WITH grid AS (
    SELECT campaign_id, unnest(range(lo, hi + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS run_day
    FROM (SELECT campaign_id, min(start_date) + INTERVAL 1 DAY AS lo,
            least(max(end_date) + INTERVAL 22 DAY, TIMESTAMP '2026-07-01') AS hi FROM dim_campaign GROUP BY campaign_id)),
  run_days AS (SELECT DISTINCT run_day::TIMESTAMP AS r FROM grid),
  ev AS (
    SELECT * FROM (
      SELECT r, event_id, campaign_id, customer_id, lower(event_type) AS event_type, lower(channel) AS channel,
        CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(event_date AS TIMESTAMP) END AS event_date
      FROM run_days JOIN l_campaign_events ON load_ts <= r
      WHERE event_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE' AND campaign_id <> 'CMP_NO_EXISTE'
      QUALIFY row_number() OVER (PARTITION BY r, event_id ORDER BY event_date DESC NULLS LAST,
        campaign_id NULLS LAST, customer_id NULLS LAST, event_type NULLS LAST, channel NULLS LAST) = 1)
    WHERE event_type IN ('sent', 'opened', 'clicked') AND event_date <= r),
  tx AS (
    SELECT r, customer_id, transaction_date, TRY_CAST(amount AS DECIMAL(18,3)) AS amount FROM (
      SELECT r, transaction_id, customer_id, card_id, merchant_id, amount, currency, installments,
        lower(transaction_status) AS transaction_status, lower(transaction_type) AS transaction_type,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(transaction_date AS TIMESTAMP) END AS transaction_date
      FROM run_days JOIN l_transactions ON load_ts <= r
      WHERE transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'TXN999999')
        AND customer_id <> 'CUST_NO_EXISTE' AND card_id <> 'CARD_NO_EXISTE' AND merchant_id <> 'MERC_NO_EXISTE'
      QUALIFY row_number() OVER (PARTITION BY r, transaction_id ORDER BY transaction_date DESC NULLS LAST,
        customer_id NULLS LAST, card_id NULLS LAST, merchant_id NULLS LAST, amount NULLS LAST, currency NULLS LAST,
        installments NULLS LAST, transaction_status NULLS LAST, transaction_type NULLS LAST) = 1)
    WHERE transaction_status = 'approved' AND transaction_type = 'purchase' AND transaction_date <= r
      AND regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND TRY_CAST(amount AS DECIMAL(18,3)) >= 0
      AND regexp_full_match(installments, '-?[0-9]+(\.[0-9]+)?')
      AND round(TRY_CAST(installments AS DECIMAL(38,18))) = 3),
  reach AS (
    SELECT r, campaign_id, customer_id, bool_or(event_type <> 'sent') AS interacted
    FROM ev GROUP BY ALL HAVING bool_or(event_type = 'sent')),
  spend AS (
    SELECT r, campaign_id, customer_id, count(*) AS n, sum(amount) AS amount
    FROM tx JOIN (SELECT DISTINCT campaign_id, unnest(range(start_date, end_date + INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS d
                  FROM dim_campaign) ON d = CAST(transaction_date AS DATE)
    GROUP BY ALL)
  SELECT g.campaign_id, g.run_day, count(h.customer_id)::BIGINT AS impacted,
    count(*) FILTER (h.interacted)::BIGINT AS interacted, count(s.n)::BIGINT AS converted,
    coalesce(sum(s.amount), 0)::DECIMAL(38,3) AS total_amount
  FROM grid g LEFT JOIN reach h ON h.r = g.run_day::TIMESTAMP AND h.campaign_id = g.campaign_id
  LEFT JOIN spend s ON s.r = h.r AND s.campaign_id = h.campaign_id AND s.customer_id = h.customer_id
  GROUP BY g.campaign_id, g.run_day)
