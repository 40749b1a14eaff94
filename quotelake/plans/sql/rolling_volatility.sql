WITH lagged AS (
  SELECT pair, load_seq, extracted_at, price,
         lag(price) OVER (PARTITION BY pair ORDER BY extracted_at, load_seq) AS prev
  FROM quote_history_base
), s AS (
  SELECT pair, load_seq, extracted_at, epoch_us(extracted_at) AS t,
         CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE
           CAST(sign(CAST(price * 100000000 AS HUGEINT) - CAST(prev * 100000000 AS HUGEINT))
                * sign(prev)
                * ((abs(CAST(price * 100000000 AS HUGEINT) - CAST(prev * 100000000 AS HUGEINT)) * 2000000
                    + abs(CAST(prev * 100000000 AS HUGEINT)))
                   // (abs(CAST(prev * 100000000 AS HUGEINT)) * 2)) AS DOUBLE) / 10000 END AS x
  FROM lagged
), w AS (
  SELECT pair, load_seq, extracted_at,
         count(x) OVER win AS changes_in_window, stddev_pop(x) OVER win AS sd
  FROM s
  WINDOW win AS (PARTITION BY pair ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
)
SELECT pair, load_seq, extracted_at, changes_in_window,
       CASE WHEN changes_in_window >= 2 THEN sd END AS volatility
FROM w
