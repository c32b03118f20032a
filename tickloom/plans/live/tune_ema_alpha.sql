-- uses: decode_ticks
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT sensor_id, price, received_at >= TIMESTAMP '2024-03-06' AS is_test,
           row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS place
    FROM decode_ticks
), walk AS (
    SELECT sensor_id, unnest([0.1, 0.2, 0.3]::DOUBLE[]) AS alpha, place, price AS smoothed, NULL::DOUBLE AS miss, is_test
    FROM queue WHERE place = 1
    UNION ALL
    SELECT q.sensor_id, alpha, q.place, smoothed + alpha * (price - smoothed), abs(price - smoothed), q.is_test
    FROM walk w JOIN queue q ON q.sensor_id = w.sensor_id AND q.place = w.place + 1
), best AS (
    SELECT sensor_id, alpha, count(miss) FILTER (NOT is_test) AS train_n, avg(miss) FILTER (NOT is_test) AS train_error,
           count(miss) FILTER (is_test) AS test_n, avg(miss) FILTER (is_test) AS test_error
    FROM walk
    GROUP BY 1, 2
    QUALIFY train_error <= min(train_error) OVER (PARTITION BY sensor_id) * (1 + 1e-9)
)
SELECT * FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY sensor_id)
