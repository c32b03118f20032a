-- uses: timed_rows, current_model
SELECT seq, sensor_id, reason NOT IN ('incomplete', 'outlier') AS accepted, reason,
       CASE WHEN reason IN ('inside', 'outlier') THEN (price - mean) / sqrt(variance) END AS z_score
FROM (
    SELECT *, CASE WHEN NOT usable THEN 'incomplete'
                   WHEN n IS NULL THEN 'unknown_series'
                   WHEN n < 10 THEN 'young_model'
                   WHEN variance <= 0 THEN 'flat_model'
                   WHEN abs(price - mean) <= 3.5 * sqrt(variance) THEN 'inside'
                   ELSE 'outlier' END AS reason
    FROM timed_rows LEFT JOIN current_model USING (sensor_id)
    WHERE is_landed
)
