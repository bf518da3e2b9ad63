SELECT * FROM fact_campaign_event
