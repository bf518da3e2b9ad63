SELECT age_band, count(*)::BIGINT AS impacted, sum(is_converted)::BIGINT AS converted,
  100.0::DOUBLE * sum(is_converted) / count(*)::DOUBLE AS conversion_rate
FROM (
  SELECT x.is_converted,
    CASE WHEN a < 18 THEN 'under_18' WHEN a < 25 THEN '18-24' WHEN a < 35 THEN '25-34' WHEN a < 45 THEN '35-44'
         WHEN a < 55 THEN '45-54' WHEN a < 65 THEN '55-64' ELSE '65+' END AS age_band
  FROM campaign_conversion_corrected x
  JOIN (SELECT customer_id, date_diff('year', birth_date, DATE '2026-07-01')
          - CASE WHEN strftime(DATE '2026-07-01', '%m-%d') < strftime(birth_date, '%m-%d') THEN 1 ELSE 0 END AS a
        FROM dim_customer) c ON c.customer_id = x.customer_id
  WHERE x.campaign_id = 'CMP2026053CSI'
) GROUP BY age_band
