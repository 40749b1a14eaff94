SELECT object_key,
       CASE WHEN strpos(object_key, '.') = 0 THEN object_key || '.parquet'
            ELSE regexp_replace(object_key, '\.[^.]*$', '') || '.parquet' END AS silver_key
FROM (SELECT DISTINCT object_key FROM ticker_landings)
