WITH lagged AS (
  SELECT pair, load_seq, extracted_at, price,
         lag(price) OVER (PARTITION BY pair ORDER BY extracted_at, load_seq) AS price_previous
  FROM quote_history_base
), units AS (
  SELECT *, CAST(price * 100000000 AS HUGEINT) AS a, CAST(price_previous * 100000000 AS HUGEINT) AS b
  FROM lagged
)
SELECT pair, load_seq, extracted_at, price, price_previous,
       CASE WHEN b IS NULL OR b = 0 THEN NULL
            ELSE CAST(CAST(sign(a - b) * sign(b) * ((abs(a - b) * 2000000 + abs(b)) // (abs(b) * 2))
                      AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) END AS pct_change
FROM units
