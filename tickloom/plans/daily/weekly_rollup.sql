-- uses: finite_summaries
WITH used AS (
    SELECT *, summary_date - (isodow(summary_date) - 1)::INT AS week_start, tick_count AS n,
           CASE WHEN tick_count = 1 THEN 0 ELSE volatility END AS v, mean_price AS m
    FROM finite_summaries
    WHERE tick_count > 0 AND mean_price IS NOT NULL
), centres AS (
    SELECT sensor_id, week_start, sum(n * m) / sum(n) AS centre FROM used GROUP BY 1, 2
)
SELECT sensor_id, week_start, count(*) AS day_count, sum(n)::BIGINT AS tick_count,
       first(open_price ORDER BY summary_date) FILTER (open_price IS NOT NULL) AS open_price,
       last(close_price ORDER BY summary_date) FILTER (close_price IS NOT NULL) AS close_price,
       min(min_price) AS min_price, max(max_price) AS max_price, max(centre) AS mean_price,
       CASE WHEN sum(n) > 1 AND bool_and(v IS NOT NULL)
            THEN sqrt(sum((n - 1) * v ^ 2 + n * (m - centre) ^ 2) / (sum(n) - 1)) END AS volatility
FROM used JOIN centres USING (sensor_id, week_start)
GROUP BY 1, 2
