SELECT *, CAST(transaction_date AS DATE) AS transaction_day FROM fact_transaction
