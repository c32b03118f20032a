-- uses: timed_rows
SELECT trained.*, count(*) FILTER (std_dev > 0 AND abs(price - mean) > 3 * std_dev) AS anomalies
FROM (
    SELECT sensor_id, count(*) AS n, avg(price) AS mean,
           CASE WHEN min(price) = max(price) THEN 0 ELSE stddev_samp(price) END AS std_dev,
           min(ts) AS trained_from, max(ts) AS trained_to
    FROM timed_rows WHERE usable GROUP BY sensor_id
) trained JOIN timed_rows USING (sensor_id)
WHERE usable
GROUP BY ALL
