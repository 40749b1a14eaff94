-- Every price in USDZ by the newest rate at or before the quote's instant.
WITH rows AS (
  SELECT *, CASE WHEN length(pair) - length(replace(pair, '-', '')) = 1 THEN split_part(pair, '-', 2) END AS quote_of
  FROM quote_history_base
), valued AS (
  SELECT r.load_seq, r.pair, r.extracted_at, r.price, r.volume_24h,
         CASE WHEN r.quote_of = 'USDZ' THEN 1.0::DOUBLE
              ELSE coalesce(
                (SELECT arg_max(q.price::DOUBLE, (q.extracted_at, q.load_seq)) FROM quote_history_base q
                 WHERE q.pair = r.quote_of || '-USDZ' AND q.price > 0 AND q.extracted_at <= r.extracted_at),
                1 / (SELECT arg_max(q.price::DOUBLE, (q.extracted_at, q.load_seq)) FROM quote_history_base q
                     WHERE q.pair = 'USDZ-' || r.quote_of AND q.price > 0 AND q.extracted_at <= r.extracted_at)) END AS rate
  FROM rows r
)
SELECT load_seq, pair, extracted_at, rate, price::DOUBLE * rate AS price_value,
       volume_24h::DOUBLE * (price::DOUBLE * rate) AS volume_value
FROM valued
