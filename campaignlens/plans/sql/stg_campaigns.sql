SELECT * FROM stg_campaigns
