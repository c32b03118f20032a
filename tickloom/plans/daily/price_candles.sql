-- uses: market_ticks
SELECT resolution, sensor_id, date_trunc(resolution, ts)::TIMESTAMP AS bucket_start,
       first(price ORDER BY ts, seq) AS open_price, last(price ORDER BY ts, seq) AS close_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, count(*) AS tick_count
FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS resolution FROM market_ticks)
GROUP BY 1, 2, 3
