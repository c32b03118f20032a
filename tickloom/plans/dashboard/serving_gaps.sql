-- uses: served_prices
SELECT sensor_id, ts AS gap_start, coalesce(lead(ts) OVER w, TIMESTAMP '2024-03-06 18:00:00') AS gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) // 1000 AS gap_ms, lead(ts) OVER w IS NULL AS ongoing
FROM served_prices
WHERE ts <= TIMESTAMP '2024-03-06 18:00:00'
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts)
QUALIFY gap_end - ts > INTERVAL 30 MINUTE
