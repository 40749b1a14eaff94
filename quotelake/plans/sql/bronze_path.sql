SELECT run_id, pair, strftime(extracted_at, '%Y') AS year, strftime(extracted_at, '%m') AS month,
       strftime(extracted_at, '%d') AS day,
       'ticker/' || pair || '/' || strftime(extracted_at, '%Y/%m/%d') || '/' || pair || '_'
         || strftime(extracted_at, '%Y%m%dT%H%M%S') || '.json' AS object_key
FROM (SELECT DISTINCT run_id, extracted_at, unnest(requested) AS pair FROM extraction_runs)
WHERE pair IS NOT NULL
