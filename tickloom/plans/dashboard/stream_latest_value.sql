-- uses: decode_ticks
SELECT sensor_id, seq, ts, price, feed, count(*) OVER (PARTITION BY sensor_id) AS ticks
FROM decode_ticks
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, seq DESC) = 1
