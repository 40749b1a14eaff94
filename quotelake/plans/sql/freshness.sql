SELECT pair, updated_at,
       (epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(updated_at)) / 60000000.0
         AS minutes_since_update
FROM current_quotes_base
