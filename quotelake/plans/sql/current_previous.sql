WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY extracted_at DESC, load_seq DESC) AS rn
  FROM quote_history_base
)
SELECT c.pair, c.price AS price_current, p.price AS price_previous,
       c.extracted_at AS extracted_current, p.extracted_at AS extracted_previous
FROM ranked c JOIN ranked p ON c.pair = p.pair AND c.rn = 1 AND p.rn = 2
