SELECT count(*) FILTER (WHERE amount < 0)::BIGINT AS violations FROM fact_transaction
