SELECT count(*)::BIGINT AS violations FROM fact_transaction t
WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = t.customer_id)
