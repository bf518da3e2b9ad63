SELECT * FROM n_customers
