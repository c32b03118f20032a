-- uses: resource_usage
SELECT container_name, * EXCLUDE (container_name), max(mem_mb) OVER (PARTITION BY container_name) AS peak_mem_mb
FROM resource_usage
QUALIFY row_number() OVER (PARTITION BY container_name ORDER BY polled_at DESC, poll_id DESC) = 1
