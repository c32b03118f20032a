-- uses: market_ticks
SELECT *, avg(price) OVER w AS sma, list_stddev_samp(list(price) OVER w) AS std_dev,
       sma + 2 * std_dev AS upper_band, sma - 2 * std_dev AS lower_band
FROM market_ticks
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS 20 PRECEDING)
