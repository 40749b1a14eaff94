SELECT run_id, strftime(extracted_at, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' AS extracted_at_text,
       extracted_at AS parsed_back
FROM extraction_runs
