SELECT customer_id, group_id, group_size FROM (
  SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id)::BIGINT AS group_size
  FROM (
    SELECT customer_id, min(label) AS group_id FROM card_reach GROUP BY customer_id))
WHERE group_size >= 2
