SELECT pair, volume_24h,
       CASE WHEN volume_24h IS NULL THEN NULL
            ELSE CAST(rank() OVER (ORDER BY volume_24h DESC NULLS LAST) AS INTEGER) END AS volume_rank
FROM current_quotes_base
