SELECT count(DISTINCT CASE WHEN is_interacted = 1 THEN customer_id END)::BIGINT AS interacted_clients FROM mart_campaign_conversion WHERE campaign_id = 'CMP2026053CSI'
