WITH req AS (
  SELECT DISTINCT run_id, unnest(requested) AS pair FROM extraction_runs
), got AS (
  SELECT DISTINCT run_id, pair FROM ticker_landings WHERE run_id IS NOT NULL
)
SELECT coalesce(req.run_id, got.run_id) AS run_id, coalesce(req.pair, got.pair) AS pair,
       CASE WHEN req.pair IS NOT NULL AND got.pair IS NOT NULL THEN 'loaded'
            WHEN req.pair IS NOT NULL THEN 'missing' ELSE 'ignored' END AS coverage
FROM (SELECT * FROM req WHERE pair IS NOT NULL) req
FULL OUTER JOIN got ON req.run_id = got.run_id AND req.pair = got.pair
