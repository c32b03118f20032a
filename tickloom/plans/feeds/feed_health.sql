-- uses: normalize_trades, normalize_quotes, normalize_snapshots
SELECT feed, date_trunc('hour', received_at) AS hour_start, count(DISTINCT seq) AS payloads,
       count(*) FILTER (doc IS NULL) AS malformed,
       count(*) FILTER (doc IS NOT NULL AND sensor_id IS NULL) AS barren,
       count(sensor_id) AS ticks, count(DISTINCT sensor_id) AS series
FROM parsed_payloads LEFT JOIN (
    SELECT seq, sensor_id
    FROM (FROM normalize_trades UNION ALL FROM normalize_quotes UNION ALL FROM normalize_snapshots)
    WHERE sensor_id IS NOT NULL AND price IS NOT NULL
) USING (seq)
GROUP BY 1, 2
