SELECT count(DISTINCT CASE WHEN is_impacted = 1 THEN customer_id END)::BIGINT AS impacted_clients FROM mart_campaign_conversion WHERE campaign_id = 'CMP2026053CSI'
