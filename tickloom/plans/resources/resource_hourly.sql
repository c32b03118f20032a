-- uses: measured_polls
SELECT container_name, date_trunc('hour', polled_at) AS hour_start, count(*) AS polls,
       max(mem_mb) AS peak_mem_mb, avg(cpu_percent) AS mean_cpu_percent,
       coalesce(sum(CASE WHEN rx < last_rx THEN rx ELSE rx - last_rx END), 0)::BIGINT AS rx_bytes,
       coalesce(sum(CASE WHEN tx < last_tx THEN tx ELSE tx - last_tx END), 0)::BIGINT AS tx_bytes
FROM (
    SELECT *, lag(rx IGNORE NULLS) OVER w AS last_rx, lag(tx IGNORE NULLS) OVER w AS last_tx
    FROM measured_polls
    WHERE NOT failed
    WINDOW w AS (PARTITION BY container_name ORDER BY polled_at, poll_id)
)
GROUP BY 1, 2
