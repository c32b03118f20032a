-- uses: timed_rows
SELECT file_name, count(*) AS total_rows,
       count(*) FILTER (calibration) AS calibration_rows,
       count(*) FILTER (NOT calibration) AS normal_rows,
       count(*) FILTER (usable) AS usable_rows,
       count(DISTINCT sensor_id) AS series, min(ts) AS first_ts, max(ts) AS last_ts
FROM timed_rows
WHERE is_landed
GROUP BY file_name
