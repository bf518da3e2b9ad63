SELECT 'raw_customers' AS source, 'created_at' AS column_name,
  count(*) FILTER (WHERE created_at IS NOT NULL AND NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL, false))::BIGINT AS failures
FROM n_customers
UNION ALL
SELECT 'raw_customers' AS source, 'birth_date' AS column_name,
  count(*) FILTER (WHERE birth_date IS NOT NULL AND NOT coalesce(regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(birth_date AS DATE) IS NOT NULL, false))::BIGINT AS failures
FROM n_customers
UNION ALL
SELECT 'raw_accounts' AS source, 'created_at' AS column_name,
  count(*) FILTER (WHERE created_at IS NOT NULL AND NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL, false))::BIGINT AS failures
FROM n_accounts
UNION ALL
SELECT 'raw_cards' AS source, 'created_at' AS column_name,
  count(*) FILTER (WHERE created_at IS NOT NULL AND NOT coalesce(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(created_at AS TIMESTAMP) IS NOT NULL, false))::BIGINT AS failures
FROM n_cards
UNION ALL
SELECT 'raw_transactions' AS source, 'transaction_date' AS column_name,
  count(*) FILTER (WHERE transaction_date IS NOT NULL AND NOT coalesce(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(transaction_date AS TIMESTAMP) IS NOT NULL, false))::BIGINT AS failures
FROM n_transactions
UNION ALL
SELECT 'raw_transactions' AS source, 'amount' AS column_name,
  count(*) FILTER (WHERE amount IS NOT NULL AND NOT coalesce(regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?'), false))::BIGINT AS failures
FROM n_transactions
UNION ALL
SELECT 'raw_transactions' AS source, 'installments' AS column_name,
  count(*) FILTER (WHERE installments IS NOT NULL AND NOT coalesce(regexp_full_match(installments, '-?[0-9]+(\.[0-9]+)?'), false))::BIGINT AS failures
FROM n_transactions
UNION ALL
SELECT 'raw_campaigns' AS source, 'start_date' AS column_name,
  count(*) FILTER (WHERE start_date IS NOT NULL AND NOT coalesce(regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(start_date AS DATE) IS NOT NULL, false))::BIGINT AS failures
FROM n_campaigns
UNION ALL
SELECT 'raw_campaigns' AS source, 'end_date' AS column_name,
  count(*) FILTER (WHERE end_date IS NOT NULL AND NOT coalesce(regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(end_date AS DATE) IS NOT NULL, false))::BIGINT AS failures
FROM n_campaigns
UNION ALL
SELECT 'raw_campaign_events' AS source, 'event_date' AS column_name,
  count(*) FILTER (WHERE event_date IS NOT NULL AND NOT coalesce(regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') AND TRY_CAST(event_date AS TIMESTAMP) IS NOT NULL, false))::BIGINT AS failures
FROM n_campaign_events
