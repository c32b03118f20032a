-- uses: decode_ticks
SELECT sensor_id, date_trunc('minute', ts) AS minute_start, count(*) AS ticks, avg(price) AS mean_price
FROM decode_ticks
GROUP BY 1, 2
