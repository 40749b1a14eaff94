SELECT pair, CAST(rn AS INTEGER) AS rn, load_seq, price, extracted_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY extracted_at DESC, load_seq DESC) AS rn
  FROM quote_history_base
) WHERE rn <= 2
