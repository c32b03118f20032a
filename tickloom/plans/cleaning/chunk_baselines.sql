-- The baseline that each chunk meets; the row after a series' last chunk is the one that it ends with.
-- uses: chunked_rows, current_model
WITH RECURSIVE chunks AS MATERIALIZED (
    SELECT sensor_id, chunk_id, coalesce(list(price) FILTER (usable), []) AS prices FROM chunked_rows GROUP BY 1, 2
), learning AS (
    SELECT sensor_id, chunk_id, coalesce(n, 0) AS n, coalesce(mean, 0) AS mean, coalesce(variance, 0) AS variance
    FROM chunks LEFT JOIN current_model USING (sensor_id)
    WHERE chunk_id = 0
    UNION ALL
    SELECT sensor_id, chunk_id + 1, n + k,
           CASE WHEN k = 0 THEN mean ELSE mean + shift * (k / (n + k)) END,
           CASE WHEN k = 0 THEN variance
                ELSE (n * variance + k * list_var_pop(kept) + shift ^ 2 * n * k / (n + k)) / (n + k) END
    FROM (
        SELECT *,
               list_filter(prices, lambda p: n < 10 OR variance <= 0 OR abs(p - mean) <= 3.5 * sqrt(variance)) AS kept,
               len(kept) AS k,
               CASE WHEN list_min(kept) = list_max(kept) THEN kept[1] ELSE list_avg(kept) END - mean AS shift
        FROM learning JOIN chunks USING (sensor_id, chunk_id)
    )
)
SELECT * FROM learning
