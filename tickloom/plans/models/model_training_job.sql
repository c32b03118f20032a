-- uses: timed_rows
SELECT sensor_id, count(*) AS n, avg(price) AS mean,
       CASE WHEN min(price) = max(price) THEN 0 ELSE stddev_samp(price) END AS std_dev,
       date_diff('second', min(min(ts)) OVER (), max(max(ts)) OVER ()) AS coverage_seconds
FROM timed_rows
WHERE usable AND (is_landed OR archive_date = DATE '2024-03-06') AND ts >= TIMESTAMP '2024-03-06 17:55:00'
GROUP BY sensor_id
QUALIFY coverage_seconds >= 300
