WITH chg AS (
  SELECT *, CAST(price_current * 100000000 AS HUGEINT) AS a,
         CAST(price_previous * 100000000 AS HUGEINT) AS b
  FROM price_change_base
), recomputed AS (
  SELECT *, CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
                 ELSE CAST(CAST(sign(a - b) * sign(b) * ((abs(a - b) * 2000000 + abs(b)) // (abs(b) * 2))
                           AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) END AS r
  FROM chg
)
SELECT 'quote_history_base' AS table_name, 'null_required' AS rule,
       count(*) FILTER (WHERE load_seq IS NULL OR pair IS NULL OR price IS NULL
                        OR extracted_at IS NULL OR inserted_at IS NULL) AS violations
FROM quote_history_base
UNION ALL SELECT 'quote_history_base', 'pair_too_long', count(*) FILTER (WHERE length(pair) > 20)
FROM quote_history_base
UNION ALL SELECT 'quote_history_base', 'amount_overflow',
       count(*) FILTER (WHERE abs(price) >= 1000000000000 OR abs(volume_24h) >= 1000000000000)
FROM quote_history_base
UNION ALL SELECT 'quote_history_base', 'duplicate_load_seq', count(load_seq) - count(DISTINCT load_seq)
FROM quote_history_base
UNION ALL SELECT 'current_quotes_base', 'null_required',
       count(*) FILTER (WHERE pair IS NULL OR price IS NULL OR updated_at IS NULL)
FROM current_quotes_base
UNION ALL SELECT 'current_quotes_base', 'pair_too_long', count(*) FILTER (WHERE length(pair) > 20)
FROM current_quotes_base
UNION ALL SELECT 'current_quotes_base', 'amount_overflow',
       count(*) FILTER (WHERE abs(price) >= 1000000000000 OR abs(bid) >= 1000000000000
                        OR abs(ask) >= 1000000000000 OR abs(volume_24h) >= 1000000000000)
FROM current_quotes_base
UNION ALL SELECT 'current_quotes_base', 'duplicate_key', count(pair) - count(DISTINCT pair)
FROM current_quotes_base
UNION ALL SELECT 'price_change_base', 'null_required',
       count(*) FILTER (WHERE pair IS NULL OR calculated_at IS NULL)
FROM price_change_base
UNION ALL SELECT 'price_change_base', 'pair_too_long', count(*) FILTER (WHERE length(pair) > 20)
FROM price_change_base
UNION ALL SELECT 'price_change_base', 'amount_overflow',
       count(*) FILTER (WHERE abs(price_current) >= 1000000000000
                        OR abs(price_previous) >= 1000000000000)
FROM price_change_base
UNION ALL SELECT 'price_change_base', 'duplicate_key', count(pair) - count(DISTINCT pair)
FROM price_change_base
UNION ALL SELECT 'price_change_base', 'pct_mismatch',
       count(*) FILTER (WHERE pct_change IS NOT NULL AND (r IS NULL OR pct_change <> r))
FROM recomputed
UNION ALL SELECT 'price_change_base', 'null_pct_nonzero_previous',
       count(*) FILTER (WHERE pct_change IS NULL AND price_previous IS NOT NULL
                        AND price_previous <> 0 AND price_current IS NOT NULL)
FROM price_change_base
