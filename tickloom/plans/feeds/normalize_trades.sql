-- uses: parsed_payloads
SELECT seq, symbol, sensor_id, epoch_ms(millis) AS ts, CASE WHEN isfinite(amount) THEN amount END AS price
FROM (
    SELECT seq, lower(doc ->> '$.data.s') AS symbol, try_cast(doc ->> '$.data.E' AS BIGINT) AS millis,
           try_cast(doc ->> '$.data.p' AS DOUBLE) AS amount
    FROM parsed_payloads
    WHERE feed = 'trade' AND (doc ->> '$.data.e') = 'trade' AND json_type(doc, '$.data.E') IN ('BIGINT', 'UBIGINT')
) JOIN feed_symbols USING (symbol)
WHERE millis >= 0 AND millis < epoch_ms(TIMESTAMP '10000-01-01')
