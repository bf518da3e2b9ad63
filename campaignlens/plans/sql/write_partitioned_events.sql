SELECT *, CAST(event_date AS DATE) AS event_day FROM fact_campaign_event
