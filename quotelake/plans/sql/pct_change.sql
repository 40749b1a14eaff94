WITH s AS (
  SELECT pair, CAST(price_current * 100000000 AS HUGEINT) AS a,
         CAST(price_previous * 100000000 AS HUGEINT) AS b
  FROM price_change_base
)
SELECT pair,
       CASE WHEN a IS NULL OR b IS NULL OR b = 0 THEN NULL
            ELSE CAST(CAST(sign(a - b) * sign(b) * ((abs(a - b) * 2000000 + abs(b)) // (abs(b) * 2))
                      AS DECIMAL(38,0)) * CAST(0.0001 AS DECIMAL(5,4)) AS DECIMAL(20,4)) END AS pct_recomputed
FROM s
