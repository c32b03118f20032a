-- uses: decode_ticks
SELECT * FROM decode_ticks QUALIFY seq = min(seq) OVER (PARTITION BY sensor_id, ts, price, feed)
