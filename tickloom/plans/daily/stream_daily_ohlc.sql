-- uses: decode_ticks
SELECT sensor_id, ts::DATE AS summary_date,
       first(price ORDER BY ts, seq) AS open_price, last(price ORDER BY ts, seq) AS close_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, stddev_samp(price) AS volatility,
       count(*) AS tick_count, close_price - open_price AS daily_change,
       CASE WHEN open_price > 0 THEN 100 * daily_change / open_price ELSE 0 END AS daily_change_pct
FROM decode_ticks
GROUP BY 1, 2
