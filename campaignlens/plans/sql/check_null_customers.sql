SELECT count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS violations FROM fact_transaction
