-- uses: market_ticks
SELECT *, lag(price, 10) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS base_price,
       CASE WHEN base_price > 0 THEN 100 * (price - base_price) / base_price ELSE 0 END AS momentum
FROM market_ticks
