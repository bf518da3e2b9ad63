SELECT currency, count(*)::BIGINT AS transactions, sum(amount)::DECIMAL(38,3) AS total_amount,
  coalesce(currency = 'CLP', false) AS is_expected
FROM fact_transaction GROUP BY currency
