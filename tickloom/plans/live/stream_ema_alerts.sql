-- uses: ema_filter
SELECT seq, sensor_id, ts, price, pre_mean AS expected, (price - pre_mean) / pre_std AS z_score
FROM ema_filter
WHERE NOT pre_ok
