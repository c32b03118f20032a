-- uses: band_steps, served_prices
WITH written AS (
    SELECT sensor_id, date_trunc('millisecond', band_steps.ts) AS ts, price, m AS ema_mean, v AS ema_variance
    FROM band_steps
    WHERE gated AND post_ok
    QUALIFY place = max(place) OVER (PARTITION BY sensor_id, date_trunc('millisecond', band_steps.ts))
)
SELECT * FROM written
UNION ALL BY NAME
SELECT * FROM served_prices ANTI JOIN written USING (sensor_id, ts)
