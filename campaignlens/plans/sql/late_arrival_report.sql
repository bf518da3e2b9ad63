SELECT CAST(load_ts AS DATE) AS load_day, count(*)::BIGINT AS rows_loaded,
  count(*) FILTER (WHERE lateness > 24)::BIGINT AS late_rows, max(lateness) AS max_lateness_hours
FROM (
  SELECT load_ts, date_diff('microsecond',
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(transaction_date AS TIMESTAMP) END, load_ts)::DOUBLE / 3600000000.0 AS lateness
  FROM raw_transactions
) GROUP BY 1
