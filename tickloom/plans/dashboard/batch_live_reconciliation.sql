-- uses: served_prices
SELECT *, CASE WHEN batch_mean IS NULL THEN 'live_only'
               WHEN live_mean IS NULL THEN 'batch_only'
               WHEN abs(live_mean - batch_mean) <= 0.01 * abs(batch_mean) THEN 'agree'
               ELSE 'differ' END AS verdict
FROM (
    SELECT sensor_id, ts::DATE AS summary_date, count(*) AS live_count, avg(price) AS live_mean
    FROM served_prices WHERE isfinite(price) GROUP BY 1, 2
) FULL JOIN (
    SELECT sensor_id, summary_date, tick_count AS batch_count, mean_price AS batch_mean
    FROM stored_summaries WHERE sensor_id <> '' AND isfinite(mean_price)
) USING (sensor_id, summary_date)
