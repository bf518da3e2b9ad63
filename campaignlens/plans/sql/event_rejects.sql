SELECT event_id, campaign_id, customer_id, event_date, event_type, channel, reason
FROM (
  SELECT *,
    CASE WHEN event_id IS NULL THEN 'missing_id'
         WHEN customer_id IS NULL OR customer_id = 'CUST_NO_EXISTE'
           OR campaign_id IS NULL OR campaign_id = 'CMP_NO_EXISTE' THEN 'bad_reference'
         WHEN rn > 1 THEN 'superseded'
         WHEN et IS NULL OR et NOT IN ('sent', 'opened', 'clicked') THEN 'unknown_type'
    END AS reason
  FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, passes ORDER BY ed DESC NULLS LAST,
      campaign_id ASC NULLS LAST, customer_id ASC NULLS LAST, et ASC NULLS LAST, ch ASC NULLS LAST,
      event_date ASC NULLS LAST, event_type ASC NULLS LAST, channel ASC NULLS LAST) AS rn
    FROM (
      SELECT *,
        CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(event_date AS TIMESTAMP) END AS ed,
        lower(event_type) AS et, lower(channel) AS ch,
        coalesce(event_id IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE'
          AND campaign_id IS NOT NULL AND campaign_id <> 'CMP_NO_EXISTE', false) AS passes
      FROM n_campaign_events)))
WHERE reason IS NOT NULL
