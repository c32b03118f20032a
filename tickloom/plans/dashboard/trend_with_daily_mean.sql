-- uses: minute_means
SELECT sensor_id, minute_start, points.mean_price, today.mean_price AS daily_mean
FROM minute_means points
LEFT JOIN (FROM stored_summaries WHERE summary_date = DATE '2024-03-06') today USING (sensor_id)
