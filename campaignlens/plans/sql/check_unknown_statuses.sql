SELECT DISTINCT transaction_status FROM fact_transaction
WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('approved', 'reversed', 'rejected', 'pending')
