SELECT * FROM dim_campaign
