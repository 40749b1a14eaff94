SELECT pair, price, bid, ask, updated_at FROM current_quotes_base ORDER BY pair
