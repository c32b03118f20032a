-- uses: market_ticks
SELECT *, 100 - 100 / (1 + CASE WHEN max(loss) OVER w > 0 THEN avg(gain) OVER w / avg(loss) OVER w ELSE 100 END) AS rsi
FROM (
    SELECT *, price - lag(price) OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS price_change,
           CASE WHEN price_change > 0 THEN price_change ELSE 0 END AS gain,
           CASE WHEN price_change < 0 THEN -price_change ELSE 0 END AS loss
    FROM market_ticks
)
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, seq ROWS 14 PRECEDING)
