SELECT h.pair, h.extracted_at, h.price, h.load_seq
FROM quote_history_base h
WHERE h.pair IN (SELECT pair FROM tracked_pairs WHERE quote_asset = 'USDQ')
ORDER BY h.pair, h.extracted_at, h.load_seq
