-- uses: timed_rows
SELECT feed, date_trunc('hour', landed_at) AS hour_start, count(*) AS ticks,
       count(*) FILTER (newest_before > ts) AS out_of_order,
       count(*) FILTER (ts::DATE < landed_at::DATE) AS earlier_day,
       count(*) FILTER (ts > landed_at) AS ahead,
       max(epoch_us(landed_at) - epoch_us(ts)) / 1e6 AS max_delay_seconds
FROM (
    SELECT *, max(ts) OVER earlier AS newest_before
    FROM timed_rows
    WHERE is_landed AND sensor_id IS NOT NULL AND ts IS NOT NULL
    WINDOW earlier AS (PARTITION BY sensor_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
GROUP BY 1, 2
