-- Shared cleaning steps, as CTEs over the raw tables (DuckDB dialect).
-- Raw extract null tokens (pandas' default NA strings).
null_tokens AS (SELECT unnest(['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']) AS v),
n_customers AS (
  SELECT
    CASE WHEN customer_id IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN created_at IN (SELECT v FROM null_tokens) THEN NULL ELSE created_at END AS created_at,
    CASE WHEN birth_date IN (SELECT v FROM null_tokens) THEN NULL ELSE birth_date END AS birth_date,
    CASE WHEN gender IN (SELECT v FROM null_tokens) THEN NULL ELSE gender END AS gender,
    CASE WHEN region IN (SELECT v FROM null_tokens) THEN NULL ELSE region END AS region,
    CASE WHEN city IN (SELECT v FROM null_tokens) THEN NULL ELSE city END AS city,
    CASE WHEN customer_status IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_status END AS customer_status,
    CASE WHEN risk_segment IN (SELECT v FROM null_tokens) THEN NULL ELSE risk_segment END AS risk_segment,
    CASE WHEN income_range IN (SELECT v FROM null_tokens) THEN NULL ELSE income_range END AS income_range
  FROM raw_customers
),
n_accounts AS (
  SELECT
    CASE WHEN account_id IN (SELECT v FROM null_tokens) THEN NULL ELSE account_id END AS account_id,
    CASE WHEN customer_id IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN account_type IN (SELECT v FROM null_tokens) THEN NULL ELSE account_type END AS account_type,
    CASE WHEN created_at IN (SELECT v FROM null_tokens) THEN NULL ELSE created_at END AS created_at,
    CASE WHEN status IN (SELECT v FROM null_tokens) THEN NULL ELSE status END AS status
  FROM raw_accounts
),
n_cards AS (
  SELECT
    CASE WHEN card_id IN (SELECT v FROM null_tokens) THEN NULL ELSE card_id END AS card_id,
    CASE WHEN customer_id IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN account_id IN (SELECT v FROM null_tokens) THEN NULL ELSE account_id END AS account_id,
    CASE WHEN card_type IN (SELECT v FROM null_tokens) THEN NULL ELSE card_type END AS card_type,
    CASE WHEN created_at IN (SELECT v FROM null_tokens) THEN NULL ELSE created_at END AS created_at,
    CASE WHEN status IN (SELECT v FROM null_tokens) THEN NULL ELSE status END AS status
  FROM raw_cards
),
n_transactions AS (
  SELECT
    CASE WHEN transaction_id IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_id END AS transaction_id,
    CASE WHEN customer_id IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN card_id IN (SELECT v FROM null_tokens) THEN NULL ELSE card_id END AS card_id,
    CASE WHEN merchant_id IN (SELECT v FROM null_tokens) THEN NULL ELSE merchant_id END AS merchant_id,
    CASE WHEN transaction_date IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_date END AS transaction_date,
    CASE WHEN amount IN (SELECT v FROM null_tokens) THEN NULL ELSE amount END AS amount,
    CASE WHEN currency IN (SELECT v FROM null_tokens) THEN NULL ELSE currency END AS currency,
    CASE WHEN installments IN (SELECT v FROM null_tokens) THEN NULL ELSE installments END AS installments,
    CASE WHEN transaction_status IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_status END AS transaction_status,
    CASE WHEN transaction_type IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_type END AS transaction_type
  FROM raw_transactions
),
n_merchants AS (
  SELECT
    CASE WHEN merchant_id IN (SELECT v FROM null_tokens) THEN NULL ELSE merchant_id END AS merchant_id,
    CASE WHEN merchant_name IN (SELECT v FROM null_tokens) THEN NULL ELSE merchant_name END AS merchant_name,
    CASE WHEN merchant_category IN (SELECT v FROM null_tokens) THEN NULL ELSE merchant_category END AS merchant_category,
    CASE WHEN region IN (SELECT v FROM null_tokens) THEN NULL ELSE region END AS region,
    CASE WHEN city IN (SELECT v FROM null_tokens) THEN NULL ELSE city END AS city
  FROM raw_merchants
),
n_campaigns AS (
  SELECT
    CASE WHEN campaign_id IN (SELECT v FROM null_tokens) THEN NULL ELSE campaign_id END AS campaign_id,
    CASE WHEN campaign_name IN (SELECT v FROM null_tokens) THEN NULL ELSE campaign_name END AS campaign_name,
    CASE WHEN start_date IN (SELECT v FROM null_tokens) THEN NULL ELSE start_date END AS start_date,
    CASE WHEN end_date IN (SELECT v FROM null_tokens) THEN NULL ELSE end_date END AS end_date,
    CASE WHEN campaign_type IN (SELECT v FROM null_tokens) THEN NULL ELSE campaign_type END AS campaign_type,
    CASE WHEN target_product IN (SELECT v FROM null_tokens) THEN NULL ELSE target_product END AS target_product
  FROM raw_campaigns
),
n_campaign_events AS (
  SELECT
    CASE WHEN event_id IN (SELECT v FROM null_tokens) THEN NULL ELSE event_id END AS event_id,
    CASE WHEN campaign_id IN (SELECT v FROM null_tokens) THEN NULL ELSE campaign_id END AS campaign_id,
    CASE WHEN customer_id IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN event_date IN (SELECT v FROM null_tokens) THEN NULL ELSE event_date END AS event_date,
    CASE WHEN event_type IN (SELECT v FROM null_tokens) THEN NULL ELSE event_type END AS event_type,
    CASE WHEN channel IN (SELECT v FROM null_tokens) THEN NULL ELSE channel END AS channel
  FROM raw_campaign_events
),
c_typed AS (
  SELECT customer_id,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
    CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN TRY_CAST(birth_date AS DATE) END AS birth_date,
    upper(gender) AS gender, region, city, lower(customer_status) AS customer_status,
    lower(risk_segment) AS risk_segment, income_range
  FROM n_customers
  WHERE customer_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE'
),
c_latest AS (
  SELECT * FROM c_typed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC NULLS LAST,
    birth_date ASC NULLS LAST, gender ASC NULLS LAST, region ASC NULLS LAST, city ASC NULLS LAST,
    customer_status ASC NULLS LAST, risk_segment ASC NULLS LAST, income_range ASC NULLS LAST) = 1
),
stg_customers AS (
  SELECT * FROM c_latest WHERE birth_date IS NOT NULL AND birth_date <= DATE '2026-07-01'
),
a_typed AS (
  SELECT account_id, customer_id, lower(account_type) AS account_type,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
    lower(status) AS status
  FROM n_accounts
  WHERE account_id IS NOT NULL AND account_id <> 'ACC_NO_EXISTE'
    AND customer_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE'
),
stg_accounts AS (
  SELECT * FROM (
    SELECT * FROM a_typed
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY created_at DESC NULLS LAST,
      customer_id ASC NULLS LAST, account_type ASC NULLS LAST, status ASC NULLS LAST) = 1)
  WHERE status IN ('active', 'inactive', 'blocked', 'closed')
),
k_typed AS (
  SELECT card_id, customer_id, account_id, lower(card_type) AS card_type,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(created_at AS TIMESTAMP) END AS created_at,
    lower(status) AS status
  FROM n_cards
  WHERE card_id IS NOT NULL AND card_id <> 'CARD_NO_EXISTE'
    AND customer_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE'
    AND account_id IS NOT NULL AND account_id <> 'ACC_NO_EXISTE'
),
stg_cards AS (
  SELECT * FROM (
    SELECT * FROM k_typed
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY created_at DESC NULLS LAST,
      customer_id ASC NULLS LAST, account_id ASC NULLS LAST, card_type ASC NULLS LAST,
      status ASC NULLS LAST) = 1)
  WHERE status IN ('active', 'inactive', 'blocked', 'expired')
),
t_typed AS (
  SELECT transaction_id, customer_id, card_id, merchant_id,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(transaction_date AS TIMESTAMP) END AS transaction_date,
    amount, currency, installments,
    lower(transaction_status) AS transaction_status, lower(transaction_type) AS transaction_type
  FROM n_transactions
  WHERE transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'TXN999999')
    AND customer_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE'
    AND card_id IS NOT NULL AND card_id <> 'CARD_NO_EXISTE'
    AND merchant_id IS NOT NULL AND merchant_id <> 'MERC_NO_EXISTE'
),
t_latest AS (
  SELECT * FROM t_typed
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date DESC NULLS LAST,
    customer_id ASC NULLS LAST, card_id ASC NULLS LAST, merchant_id ASC NULLS LAST,
    amount ASC NULLS LAST, currency ASC NULLS LAST, installments ASC NULLS LAST,
    transaction_status ASC NULLS LAST, transaction_type ASC NULLS LAST) = 1
),
stg_transactions AS (
  SELECT * FROM t_latest
  WHERE transaction_date IS NOT NULL AND transaction_date <= TIMESTAMP '2026-07-01 00:00:00'
    AND transaction_status IN ('approved', 'reversed', 'rejected', 'pending')
    AND transaction_type IN ('purchase', 'refund', 'withdrawal')
),
stg_merchants AS (
  SELECT * FROM (
    SELECT merchant_id, merchant_name, lower(merchant_category) AS merchant_category, region, city
    FROM n_merchants WHERE merchant_id IS NOT NULL AND merchant_id <> 'MERC_NO_EXISTE')
  QUALIFY row_number() OVER (PARTITION BY merchant_id ORDER BY merchant_name DESC NULLS LAST,
    merchant_category ASC NULLS LAST, region ASC NULLS LAST, city ASC NULLS LAST) = 1
),
stg_campaigns AS (
  SELECT * FROM (
    SELECT campaign_id, campaign_name,
      CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(start_date AS DATE) END AS start_date,
      CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(end_date AS DATE) END AS end_date,
      lower(campaign_type) AS campaign_type, lower(target_product) AS target_product
    FROM n_campaigns WHERE campaign_id IS NOT NULL AND campaign_id <> 'CMP_NO_EXISTE')
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND start_date <= end_date
),
e_typed AS (
  SELECT event_id, campaign_id, customer_id,
    CASE WHEN regexp_full_match(event_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(event_date AS TIMESTAMP) END AS event_date,
    lower(event_type) AS event_type, lower(channel) AS channel
  FROM n_campaign_events
  WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE'
    AND campaign_id IS NOT NULL AND campaign_id <> 'CMP_NO_EXISTE'
),
stg_campaign_events AS (
  SELECT * FROM (
    SELECT * FROM e_typed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY event_date DESC NULLS LAST,
      campaign_id ASC NULLS LAST, customer_id ASC NULLS LAST, event_type ASC NULLS LAST,
      channel ASC NULLS LAST) = 1)
  WHERE event_type IN ('sent', 'opened', 'clicked')
),
dim_customer AS (SELECT * FROM stg_customers),
dim_merchant AS (SELECT * FROM stg_merchants),
dim_campaign AS (SELECT * FROM stg_campaigns),
fact_transaction AS (
  SELECT t.transaction_id, t.customer_id, t.card_id, t.merchant_id, t.transaction_date,
    CASE WHEN regexp_full_match(t.amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(t.amount AS DECIMAL(18,3)) END AS amount,
    t.currency,
    CASE WHEN regexp_full_match(t.installments, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(round(TRY_CAST(t.installments AS DECIMAL(38,18))) AS INTEGER) END AS installments,
    t.transaction_status, t.transaction_type,
    c.risk_segment AS customer_risk_segment, m.merchant_category
  FROM stg_transactions t
  LEFT JOIN dim_customer c ON t.customer_id = c.customer_id
  LEFT JOIN dim_merchant m ON t.merchant_id = m.merchant_id
  WHERE t.transaction_status = 'approved'
),
fact_campaign_event AS (
  SELECT e.event_id, e.campaign_id, e.customer_id, e.event_date, e.event_type, e.channel,
    c.risk_segment AS customer_risk_segment, k.start_date AS campaign_start_date, k.end_date AS campaign_end_date
  FROM stg_campaign_events e
  LEFT JOIN dim_customer c ON e.customer_id = c.customer_id
  LEFT JOIN dim_campaign k ON e.campaign_id = k.campaign_id
),
mart_pairs AS (SELECT DISTINCT campaign_id, customer_id FROM fact_campaign_event WHERE event_type = 'sent'),
mart_e AS (
  SELECT p.campaign_id, p.customer_id, count(*) AS n_e,
    max(CASE WHEN e.event_type IN ('opened', 'clicked') THEN 1 ELSE 0 END) AS inter
  FROM mart_pairs p JOIN fact_campaign_event e
    ON e.campaign_id = p.campaign_id AND e.customer_id = p.customer_id
  GROUP BY p.campaign_id, p.customer_id
),
mart_t AS (
  SELECT p.campaign_id, p.customer_id, sum(t.amount) AS amt, count(DISTINCT t.transaction_id) AS n,
    max(CASE WHEN t.transaction_type = 'purchase' THEN 1 ELSE 0 END) AS buy
  FROM mart_pairs p JOIN fact_transaction t ON t.customer_id = p.customer_id AND t.installments = 3
  WHERE EXISTS (SELECT 1 FROM dim_campaign k WHERE k.campaign_id = p.campaign_id
    AND t.transaction_date BETWEEN CAST(k.start_date AS TIMESTAMP) AND CAST(k.end_date AS TIMESTAMP))
  GROUP BY p.campaign_id, p.customer_id
),
mart_campaign_conversion AS (
  SELECT e.campaign_id, e.customer_id, 1 AS is_impacted, CAST(e.inter AS INTEGER) AS is_interacted,
    CASE WHEN e.campaign_id = 'CMP2026053CSI' AND t.buy = 1 THEN 1 ELSE 0 END AS is_converted,
    CAST(coalesce(t.amt * e.n_e, 0) AS DECIMAL(38,3)) AS total_3csi_amount,
    CAST(coalesce(t.n, 0) AS BIGINT) AS total_3csi_transactions,
    CASE WHEN coalesce(t.n, 0) > 0 THEN CAST(coalesce(t.amt * e.n_e, 0) AS DOUBLE) / CAST(t.n AS DOUBLE)
         ELSE 0.0 END AS avg_ticket_3csi
  FROM mart_e e LEFT JOIN mart_t t ON t.campaign_id = e.campaign_id AND t.customer_id = e.customer_id
),
x_events AS (
  SELECT * FROM fact_campaign_event
  WHERE event_date IS NOT NULL AND event_date <= TIMESTAMP '2026-07-01 00:00:00'
),
x_pairs AS (SELECT DISTINCT campaign_id, customer_id FROM x_events WHERE event_type = 'sent'),
x_t AS (
  SELECT p.campaign_id, p.customer_id, t.transaction_id, t.transaction_date, t.amount, t.merchant_category
  FROM x_pairs p JOIN fact_transaction t ON t.customer_id = p.customer_id AND t.installments = 3
    AND t.transaction_type = 'purchase' AND t.amount IS NOT NULL AND t.amount >= 0
  WHERE EXISTS (SELECT 1 FROM dim_campaign k WHERE k.campaign_id = p.campaign_id
    AND t.transaction_date >= CAST(k.start_date AS TIMESTAMP)
    AND t.transaction_date < CAST(k.end_date + INTERVAL 1 DAY AS TIMESTAMP))
),
campaign_conversion_corrected AS (
  SELECT p.campaign_id, p.customer_id, 1 AS is_impacted,
    CASE WHEN EXISTS (SELECT 1 FROM x_events e WHERE e.campaign_id = p.campaign_id
                      AND e.customer_id = p.customer_id AND e.event_type IN ('opened', 'clicked'))
         THEN 1 ELSE 0 END AS is_interacted,
    CASE WHEN coalesce(s.n, 0) > 0 THEN 1 ELSE 0 END AS is_converted,
    CAST(coalesce(s.amt, 0) AS DECIMAL(38,3)) AS total_3csi_amount,
    CAST(coalesce(s.n, 0) AS BIGINT) AS total_3csi_transactions,
    CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(s.amt AS DOUBLE) / CAST(s.n AS DOUBLE) ELSE 0.0 END AS avg_ticket_3csi
  FROM x_pairs p LEFT JOIN (
    SELECT campaign_id, customer_id, sum(amount) AS amt, count(*) AS n FROM x_t GROUP BY campaign_id, customer_id
  ) s ON s.campaign_id = p.campaign_id AND s.customer_id = p.customer_id
),
-- l_<table>: as n_<table>, keeping the loader's load_ts.
l_transactions AS (
  SELECT
    CASE WHEN transaction_id IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_id END AS transaction_id,
    CASE WHEN customer_id IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN card_id IN (SELECT v FROM null_tokens) THEN NULL ELSE card_id END AS card_id,
    CASE WHEN merchant_id IN (SELECT v FROM null_tokens) THEN NULL ELSE merchant_id END AS merchant_id,
    CASE WHEN transaction_date IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_date END AS transaction_date,
    CASE WHEN amount IN (SELECT v FROM null_tokens) THEN NULL ELSE amount END AS amount,
    CASE WHEN currency IN (SELECT v FROM null_tokens) THEN NULL ELSE currency END AS currency,
    CASE WHEN installments IN (SELECT v FROM null_tokens) THEN NULL ELSE installments END AS installments,
    CASE WHEN transaction_status IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_status END AS transaction_status,
    CASE WHEN transaction_type IN (SELECT v FROM null_tokens) THEN NULL ELSE transaction_type END AS transaction_type,
    load_ts
  FROM raw_transactions
),
l_campaign_events AS (
  SELECT
    CASE WHEN event_id IN (SELECT v FROM null_tokens) THEN NULL ELSE event_id END AS event_id,
    CASE WHEN campaign_id IN (SELECT v FROM null_tokens) THEN NULL ELSE campaign_id END AS campaign_id,
    CASE WHEN customer_id IN (SELECT v FROM null_tokens) THEN NULL ELSE customer_id END AS customer_id,
    CASE WHEN event_date IN (SELECT v FROM null_tokens) THEN NULL ELSE event_date END AS event_date,
    CASE WHEN event_type IN (SELECT v FROM null_tokens) THEN NULL ELSE event_type END AS event_type,
    CASE WHEN channel IN (SELECT v FROM null_tokens) THEN NULL ELSE channel END AS channel,
    load_ts
  FROM raw_campaign_events
),
-- Type 2 customer history: versions of dimension customers, one per creation time.
h_versions AS (
  SELECT customer_id, ts AS valid_from, lower(risk_segment) AS rs, region
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
           THEN TRY_CAST(created_at AS TIMESTAMP) END AS ts
    FROM n_customers WHERE customer_id IN (SELECT customer_id FROM dim_customer))
  WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, ts ORDER BY birth_date ASC NULLS LAST, gender ASC NULLS LAST,
    region ASC NULLS LAST, city ASC NULLS LAST, customer_status ASC NULLS LAST, risk_segment ASC NULLS LAST,
    income_range ASC NULLS LAST, created_at ASC NULLS LAST) = 1
),
h_starts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER w AS rn, lag(rs) OVER w AS prev_rs, lag(region) OVER w AS prev_region
    FROM h_versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
  WHERE rn = 1 OR prev_rs IS DISTINCT FROM rs OR prev_region IS DISTINCT FROM region
),
customer_history AS (
  SELECT customer_id, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
    rs AS risk_segment, region,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) IS NULL AS is_current
  FROM h_starts
),
-- Customers linked through cards they use (cleaned transactions) or own (cleaned cards).
card_links AS (
  SELECT DISTINCT customer_id, card_id FROM (
    SELECT customer_id, card_id FROM stg_transactions UNION ALL SELECT customer_id, card_id FROM stg_cards)
),
card_reach AS (
  WITH RECURSIVE reach(customer_id, label) AS (
    SELECT DISTINCT customer_id, customer_id FROM card_links
    UNION
    SELECT b.customer_id, r.label
    FROM reach r JOIN card_links a ON a.customer_id = r.customer_id JOIN card_links b ON b.card_id = a.card_id
  )
  SELECT * FROM reach
),
