-- uses: parsed_payloads
SELECT seq, symbol, sensor_id, received_at AS ts, try_cast(entry ->> '$.usd' AS DOUBLE) AS price
FROM (
    SELECT *
    FROM (
        SELECT seq, received_at, unnest(json_keys(doc)) AS symbol, unnest(json_extract(doc, '$.*')) AS entry,
               generate_subscripts(json_keys(doc), 1) AS place
        FROM parsed_payloads
        WHERE feed = 'snapshot'
    )
    QUALIFY place = max(place) OVER (PARTITION BY seq, symbol)
) LEFT JOIN feed_symbols USING (symbol)
WHERE json_type(entry, '$.usd') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(price)
