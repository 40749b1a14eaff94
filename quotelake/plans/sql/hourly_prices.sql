SELECT pair, date_trunc('hour', extracted_at) AS hour_start, count(*) AS quotes,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       min(price) AS min_price, max(price) AS max_price
FROM quote_history_base
GROUP BY 1, 2
