-- uses: timed_rows, current_model
SELECT sensor_id, threshold, count(*) AS ticks,
       count(*) FILTER (score < -threshold) AS below, count(*) FILTER (score > threshold) AS above,
       100 * (below + above) / ticks AS rejected_pct
FROM (
    SELECT sensor_id, round((price - mean) / sqrt(variance), 6) AS score,
           unnest([2, 2.5, 3, 3.5, 4, 5]::DOUBLE[]) AS threshold
    FROM timed_rows JOIN current_model USING (sensor_id)
    WHERE is_landed AND usable AND n >= 10 AND variance > 0
)
GROUP BY 1, 2
