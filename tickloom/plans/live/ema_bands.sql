-- uses: band_steps
SELECT seq, sensor_id, price, n, m AS ema_mean, v AS ema_variance,
       m - 3.5 * sqrt(v) AS lower_band, m + 3.5 * sqrt(v) AS upper_band
FROM band_steps
WHERE NOT gated
