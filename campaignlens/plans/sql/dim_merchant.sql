SELECT * FROM dim_merchant
