SELECT * FROM fact_transaction
