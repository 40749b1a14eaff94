-- Percent change in units of 0.0001, exact: prices scaled to integers,
-- rounded half away from zero by integer division.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pair ORDER BY extracted_at DESC, load_seq DESC) AS rn
  FROM quote_history_base
), pairs AS (
  SELECT c.pair, c.price AS price_current, p.price AS price_previous,
         CAST(c.price * 100000000 AS HUGEINT) AS a, CAST(p.price * 100000000 AS HUGEINT) AS b
  FROM ranked c JOIN ranked p ON c.pair = p.pair AND c.rn = 1 AND p.rn = 2
), units AS (
  SELECT *, CASE WHEN b = 0 THEN NULL
                 ELSE sign(a - b) * sign(b) * ((abs(a - b) * 2000000 + abs(b)) // (abs(b) * 2)) END AS u
  FROM pairs
)
SELECT pair, price_current, price_previous,
       CAST(CAST(u AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(10,4)) AS pct_change
FROM units
WHERE u IS NULL OR abs(u) < 10000000000
