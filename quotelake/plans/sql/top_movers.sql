WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY extracted_at DESC, load_seq DESC) AS rn
  FROM quote_history_base
), pairs AS (
  SELECT c.pair, CAST(c.price * 100000000 AS HUGEINT) AS a, CAST(p.price * 100000000 AS HUGEINT) AS b
  FROM ranked c JOIN ranked p ON c.pair = p.pair AND c.rn = 1 AND p.rn = 2
), units AS (
  SELECT pair, sign(a - b) * sign(b) * ((abs(a - b) * 2000000 + abs(b)) // (abs(b) * 2)) AS u
  FROM pairs WHERE b <> 0
), changes AS (
  SELECT pair, CAST(CAST(u AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS pct_change
  FROM units WHERE abs(u) < 10000000000
)
SELECT CAST(row_number() OVER (ORDER BY abs(pct_change) DESC, pair) AS INTEGER) AS move_rank,
       pair, pct_change
FROM changes
ORDER BY move_rank
LIMIT 10
