-- uses: normalize_snapshots
SELECT feed, symbol, count(*) AS payloads, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (
    SELECT feed, lower(doc ->> '$.data.s') AS symbol, received_at
    FROM parsed_payloads WHERE feed = 'trade' AND (doc ->> '$.data.e') = 'trade'
    UNION ALL SELECT feed, symbol, received_at FROM parsed_payloads WHERE feed = 'quote' AND doc IS NOT NULL
    UNION ALL SELECT 'snapshot', symbol, ts FROM normalize_snapshots
) ANTI JOIN feed_symbols USING (symbol)
WHERE symbol IS NOT NULL
GROUP BY 1, 2
