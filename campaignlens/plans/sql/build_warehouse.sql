SELECT 'dim_customer' AS table_name, count(*)::BIGINT AS row_count FROM dim_customer
UNION ALL SELECT 'dim_merchant', count(*)::BIGINT FROM dim_merchant
UNION ALL SELECT 'dim_campaign', count(*)::BIGINT FROM dim_campaign
UNION ALL SELECT 'fact_transaction', count(*)::BIGINT FROM fact_transaction
UNION ALL SELECT 'fact_campaign_event', count(*)::BIGINT FROM fact_campaign_event
UNION ALL SELECT 'mart_campaign_conversion', count(*)::BIGINT FROM mart_campaign_conversion
