SELECT 'raw_customers' AS source, count(*)::BIGINT AS rows_total,
  count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_keys, count(DISTINCT customer_id)::BIGINT AS distinct_keys,
  (SELECT count(*) FROM (SELECT customer_id FROM n_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n_customers)))::BIGINT AS exact_repeats
FROM n_customers
UNION ALL
SELECT 'raw_accounts' AS source, count(*)::BIGINT AS rows_total,
  count(*) FILTER (WHERE account_id IS NULL)::BIGINT AS null_keys, count(DISTINCT account_id)::BIGINT AS distinct_keys,
  (SELECT count(*) FROM (SELECT account_id FROM n_accounts WHERE account_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n_accounts)))::BIGINT AS exact_repeats
FROM n_accounts
UNION ALL
SELECT 'raw_cards' AS source, count(*)::BIGINT AS rows_total,
  count(*) FILTER (WHERE card_id IS NULL)::BIGINT AS null_keys, count(DISTINCT card_id)::BIGINT AS distinct_keys,
  (SELECT count(*) FROM (SELECT card_id FROM n_cards WHERE card_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n_cards)))::BIGINT AS exact_repeats
FROM n_cards
UNION ALL
SELECT 'raw_transactions' AS source, count(*)::BIGINT AS rows_total,
  count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_keys, count(DISTINCT transaction_id)::BIGINT AS distinct_keys,
  (SELECT count(*) FROM (SELECT transaction_id FROM n_transactions WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n_transactions)))::BIGINT AS exact_repeats
FROM n_transactions
UNION ALL
SELECT 'raw_merchants' AS source, count(*)::BIGINT AS rows_total,
  count(*) FILTER (WHERE merchant_id IS NULL)::BIGINT AS null_keys, count(DISTINCT merchant_id)::BIGINT AS distinct_keys,
  (SELECT count(*) FROM (SELECT merchant_id FROM n_merchants WHERE merchant_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n_merchants)))::BIGINT AS exact_repeats
FROM n_merchants
UNION ALL
SELECT 'raw_campaigns' AS source, count(*)::BIGINT AS rows_total,
  count(*) FILTER (WHERE campaign_id IS NULL)::BIGINT AS null_keys, count(DISTINCT campaign_id)::BIGINT AS distinct_keys,
  (SELECT count(*) FROM (SELECT campaign_id FROM n_campaigns WHERE campaign_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n_campaigns)))::BIGINT AS exact_repeats
FROM n_campaigns
UNION ALL
SELECT 'raw_campaign_events' AS source, count(*)::BIGINT AS rows_total,
  count(*) FILTER (WHERE event_id IS NULL)::BIGINT AS null_keys, count(DISTINCT event_id)::BIGINT AS distinct_keys,
  (SELECT count(*) FROM (SELECT event_id FROM n_campaign_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS repeated_keys,
  (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM n_campaign_events)))::BIGINT AS exact_repeats
FROM n_campaign_events
