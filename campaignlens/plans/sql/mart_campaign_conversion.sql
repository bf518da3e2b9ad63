SELECT * FROM mart_campaign_conversion
