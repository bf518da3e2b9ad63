SELECT m.merchant_category, t.transaction_status, t.transaction_type, count(*)::BIGINT AS transactions,
  sum(CASE WHEN regexp_full_match(t.amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t.amount AS DECIMAL(18,3)) END)::DECIMAL(38,3)
    AS total_amount
FROM stg_transactions t LEFT JOIN dim_merchant m ON m.merchant_id = t.merchant_id GROUP BY ALL
