SELECT pair, extracted_at, price, volume_24h, count(*) AS copies,
       min(load_seq) AS first_load_seq, max(load_seq) AS last_load_seq
FROM quote_history_base
GROUP BY pair, extracted_at, price, volume_24h
HAVING count(*) > 1
