WITH f AS (
  SELECT t.pair, c.updated_at,
         (epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(c.updated_at)) / 60000000.0
           AS minutes_since_update
  FROM tracked_pairs t LEFT JOIN current_quotes_base c ON t.pair = c.pair
  WHERE t.tracked
)
SELECT * FROM f WHERE updated_at IS NULL OR minutes_since_update > 60
