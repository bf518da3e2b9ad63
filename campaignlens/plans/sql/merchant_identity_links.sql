, named AS (
  SELECT merchant_id, trim(regexp_replace(strip_accents(lower(merchant_name)), '\s+', ' ', 'g')) AS name,
    trim(regexp_replace(strip_accents(lower(city)), '\s+', ' ', 'g')) AS city FROM dim_merchant
)
SELECT a.merchant_id, b.merchant_id AS other_merchant_id, levenshtein(a.name, b.name)::INTEGER AS distance
FROM named a JOIN named b ON a.city = b.city AND a.merchant_id < b.merchant_id
WHERE a.city <> '' AND a.name <> '' AND b.name <> ''
  AND levenshtein(a.name, b.name) * 10 <= greatest(length(a.name), length(b.name))
