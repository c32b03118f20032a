-- uses: band_steps
SELECT seq, sensor_id, ts, price, pre_m AS pre_mean, sqrt(pre_v) AS pre_std, pre_ok, post_ok
FROM band_steps
WHERE NOT gated
