-- uses: timed_rows
SELECT ts::DATE AS event_date, count(*) AS rows_in, count(*) FILTER (archive_date <> ts::DATE) AS rows_moved,
       count(DISTINCT (sensor_id, ts, price, feed)) AS rows_out, count(DISTINCT sensor_id) AS series,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM timed_rows
WHERE usable AND NOT is_landed
GROUP BY 1
