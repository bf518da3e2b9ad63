SELECT event_id, count(*)::BIGINT AS n FROM fact_campaign_event GROUP BY event_id HAVING count(*) > 1
