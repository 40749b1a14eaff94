SELECT pair, date_trunc('hour', extracted_at) AS hour_start,
       arg_min(price, (extracted_at, load_seq)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (extracted_at, load_seq)) AS close, count(*) AS quotes
FROM quote_history_base
GROUP BY 1, 2
