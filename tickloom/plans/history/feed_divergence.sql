-- uses: timed_rows
SELECT sensor_id, minute_start,
       max(price) FILTER (feed = 'trade') AS trade_price,
       max(price) FILTER (feed = 'quote') AS quote_price,
       max(price) FILTER (feed = 'snapshot') AS snapshot_price,
       max(price) - min(price) AS spread,
       CASE WHEN min(price) > 0 THEN 100 * (max(price) - min(price)) / min(price) END AS spread_pct
FROM (
    SELECT sensor_id, date_trunc('minute', ts) AS minute_start, feed, last(price ORDER BY ts, seq) AS price
    FROM timed_rows
    WHERE is_landed AND usable AND feed IN ('trade', 'quote', 'snapshot')
    GROUP BY 1, 2, 3
)
GROUP BY 1, 2
HAVING count(*) >= 2
