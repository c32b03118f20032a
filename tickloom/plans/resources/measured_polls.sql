-- Each poll once, with its figures and its byte totals over all interfaces.
SELECT poll_id, container_name, make_timestamp(epoch_us(polled_at)) AS polled_at, failed,
       CASE WHEN failed THEN 0 ELSE round_even(coalesce(memory_stats.usage, 0) / 1048576, 2) END AS mem_mb,
       CASE WHEN failed THEN 0 ELSE round_even(coalesce(rx, 0) / 1048576, 2) END AS net_rx_mb,
       CASE WHEN failed THEN 0 ELSE round_even(coalesce(tx, 0) / 1048576, 2) END AS net_tx_mb,
       CASE WHEN NOT failed AND used > 0 AND elapsed > 0
            THEN round_even(10000 * cores * used / elapsed, 0) / 100 ELSE 0 END AS cpu_percent,
       rx, tx
FROM (
    SELECT DISTINCT *,
           memory_stats IS NULL
               OR coalesce(len(list_filter(networks, lambda i: i.rx_bytes IS NULL OR i.tx_bytes IS NULL)), 0) > 0 AS failed,
           list_sum(list_transform(networks, lambda i: i.rx_bytes))::BIGINT AS rx,
           list_sum(list_transform(networks, lambda i: i.tx_bytes))::BIGINT AS tx,
           cpu_stats.cpu_usage.total_usage - precpu_stats.cpu_usage.total_usage AS used,
           cpu_stats.system_cpu_usage - precpu_stats.system_cpu_usage AS elapsed,
           coalesce(len(cpu_stats.cpu_usage.percpu_usage), 1) AS cores
    FROM container_stats
)
