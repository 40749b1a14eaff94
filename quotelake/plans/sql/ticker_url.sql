SELECT pair, 'https://quotes.example.invalid' || replace('/products/{pair}/ticker', '{pair}', pair) AS url
FROM tracked_pairs WHERE tracked
