SELECT count(DISTINCT CASE WHEN is_converted = 1 THEN customer_id END)::BIGINT AS converted_clients FROM mart_campaign_conversion WHERE campaign_id = 'CMP2026053CSI'
