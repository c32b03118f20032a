-- uses: parsed_payloads
SELECT seq, symbol, sensor_id, received_at AS ts, try_cast(doc ->> '$.data.amount' AS DOUBLE) AS price
FROM parsed_payloads LEFT JOIN feed_symbols USING (symbol)
WHERE feed = 'quote' AND isfinite(price)
