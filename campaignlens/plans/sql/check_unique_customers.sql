SELECT customer_id, count(*)::BIGINT AS n FROM dim_customer GROUP BY customer_id HAVING count(*) > 1
