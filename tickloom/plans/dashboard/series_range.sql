-- uses: served_prices
SELECT * FROM served_prices WHERE isfinite(price) AND ts >= TIMESTAMP '2024-03-05 18:00:00'
