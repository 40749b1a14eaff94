WITH lagged AS (
  SELECT pair, load_seq, extracted_at, price,
         lag(price) OVER (PARTITION BY pair ORDER BY extracted_at, load_seq) AS prev
  FROM quote_history_base
), units AS (
  SELECT *, CAST(price * 100000000 AS HUGEINT) AS a, CAST(prev * 100000000 AS HUGEINT) AS b
  FROM lagged
), series AS (
  SELECT pair, load_seq, extracted_at,
         CAST(CAST(sign(a - b) * sign(b) * ((abs(a - b) * 2000000 + abs(b)) // (abs(b) * 2))
              AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) AS pct_change
  FROM units WHERE b IS NOT NULL AND b <> 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pair
                               ORDER BY abs(pct_change) DESC, extracted_at DESC, load_seq DESC) AS peak_rank
  FROM series
)
SELECT pair, CAST(peak_rank AS INTEGER) AS peak_rank, load_seq, extracted_at, pct_change
FROM ranked WHERE peak_rank <= 3
