-- uses: chunked_rows
SELECT sensor_id, chunk_id, count(*) AS chunk_rows, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (usable) AS n, avg(price) FILTER (usable) AS mean, var_pop(price) FILTER (usable) AS variance
FROM chunked_rows
GROUP BY 1, 2
