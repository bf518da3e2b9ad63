SELECT count(*) FILTER (WHERE transaction_date > TIMESTAMP '2026-07-01 00:00:00')::BIGINT AS violations FROM fact_transaction
