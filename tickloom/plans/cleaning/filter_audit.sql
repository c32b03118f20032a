-- uses: verdicts
SELECT CASE grouping(sensor_id, chunk_id) WHEN 0 THEN 'chunk' WHEN 1 THEN 'series' ELSE 'all' END AS scope,
       sensor_id, chunk_id, count(*) AS total_rows,
       count(*) FILTER (status = 'accepted') AS clean, count(*) FILTER (status = 'rejected') AS outliers,
       count(*) FILTER (status = 'incomplete') AS incomplete, outliers + incomplete AS discarded
FROM verdicts
GROUP BY ROLLUP (sensor_id, chunk_id)
HAVING scope <> 'chunk' OR chunk_id IS NOT NULL
