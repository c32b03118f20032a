-- uses: adaptive_model
SELECT sensor_id, count(*) AS streak_ticks, min(ts) AS locked_since, avg(price) AS streak_mean, max(mean) AS model_mean
FROM (
    SELECT * FROM verdicts WHERE status <> 'incomplete'
    QUALIFY bool_and(status = 'rejected') OVER (PARTITION BY sensor_id ORDER BY ts DESC, seq DESC)
) JOIN adaptive_model USING (sensor_id)
GROUP BY sensor_id
HAVING count(*) >= 10
