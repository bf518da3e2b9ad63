SELECT campaign_id, merchant_category, count(DISTINCT customer_id)::BIGINT AS buyers,
  count(*)::BIGINT AS transactions, sum(amount)::DECIMAL(38,3) AS total_amount
FROM x_t GROUP BY campaign_id, merchant_category
