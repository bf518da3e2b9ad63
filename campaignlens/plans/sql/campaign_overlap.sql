SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*)::BIGINT AS shared_customers
FROM x_pairs a JOIN x_pairs b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id
