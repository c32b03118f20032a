-- uses: ema_filter, current_model
SELECT sensor_id, count(*) FILTER (fixed AND NOT pre_ok) AS both_reject,
       count(*) FILTER (fixed AND pre_ok) AS only_fixed,
       count(*) FILTER (NOT fixed AND NOT pre_ok) AS only_moving,
       count(*) FILTER (NOT fixed AND pre_ok) AS neither
FROM (
    SELECT *, n >= 10 AND variance > 0 AND abs(price - mean) > 3.5 * sqrt(variance) AS fixed
    FROM ema_filter JOIN current_model USING (sensor_id)
)
GROUP BY sensor_id
