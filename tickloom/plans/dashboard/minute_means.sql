-- The points of the minute trend, without the rounded price, which may go either way at a half.
-- uses: series_range
SELECT sensor_id, date_trunc('minute', ts) AS minute_start,
       row_number() OVER (PARTITION BY sensor_id ORDER BY minute_start) AS point_no,
       strftime(minute_start, '%Y-%m-%dT%H:%M:00Z') AS x, avg(price) AS mean_price, count(*) AS ticks
FROM series_range
GROUP BY 1, 2
