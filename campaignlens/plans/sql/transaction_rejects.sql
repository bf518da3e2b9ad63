SELECT transaction_id, customer_id, card_id, merchant_id, transaction_date, amount, currency, installments,
  transaction_status, transaction_type, reason
FROM (
  SELECT *,
    CASE WHEN transaction_id IS NULL THEN 'missing_id'
         WHEN starts_with(transaction_id, 'TXN999999') THEN 'test_id'
         WHEN customer_id IS NULL OR customer_id = 'CUST_NO_EXISTE' OR card_id IS NULL OR card_id = 'CARD_NO_EXISTE'
           OR merchant_id IS NULL OR merchant_id = 'MERC_NO_EXISTE' THEN 'bad_reference'
         WHEN rn > 1 THEN 'superseded'
         WHEN td IS NULL THEN 'bad_date'
         WHEN td > TIMESTAMP '2026-07-01 00:00:00' THEN 'future_date'
         WHEN st IS NULL OR st NOT IN ('approved', 'reversed', 'rejected', 'pending') THEN 'unknown_status'
         WHEN ty IS NULL OR ty NOT IN ('purchase', 'refund', 'withdrawal') THEN 'unknown_type'
    END AS reason
  FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id, passes ORDER BY td DESC NULLS LAST,
      customer_id ASC NULLS LAST, card_id ASC NULLS LAST, merchant_id ASC NULLS LAST, amount ASC NULLS LAST,
      currency ASC NULLS LAST, installments ASC NULLS LAST, st ASC NULLS LAST, ty ASC NULLS LAST,
      transaction_date ASC NULLS LAST, transaction_status ASC NULLS LAST, transaction_type ASC NULLS LAST) AS rn
    FROM (
      SELECT *,
        CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
             THEN TRY_CAST(transaction_date AS TIMESTAMP) END AS td,
        lower(transaction_status) AS st, lower(transaction_type) AS ty,
        coalesce(transaction_id IS NOT NULL AND NOT starts_with(transaction_id, 'TXN999999')
          AND customer_id IS NOT NULL AND customer_id <> 'CUST_NO_EXISTE'
          AND card_id IS NOT NULL AND card_id <> 'CARD_NO_EXISTE'
          AND merchant_id IS NOT NULL AND merchant_id <> 'MERC_NO_EXISTE', false) AS passes
      FROM n_transactions)))
WHERE reason IS NOT NULL
