-- uses: timed_rows
SELECT sensor_id, ts, price, feed,
       count(*) FILTER (is_landed) AS landed_copies, count(*) FILTER (NOT is_landed) AS archived_copies
FROM timed_rows
WHERE usable
GROUP BY 1, 2, 3, 4
