SELECT 'raw_customers' AS source, count(*)::BIGINT AS row_count FROM raw_customers
UNION ALL SELECT 'raw_accounts', count(*)::BIGINT FROM raw_accounts
UNION ALL SELECT 'raw_cards', count(*)::BIGINT FROM raw_cards
UNION ALL SELECT 'raw_transactions', count(*)::BIGINT FROM raw_transactions
UNION ALL SELECT 'raw_merchants', count(*)::BIGINT FROM raw_merchants
UNION ALL SELECT 'raw_campaigns', count(*)::BIGINT FROM raw_campaigns
UNION ALL SELECT 'raw_campaign_events', count(*)::BIGINT FROM raw_campaign_events
