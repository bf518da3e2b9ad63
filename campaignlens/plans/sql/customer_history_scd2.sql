SELECT * FROM customer_history
