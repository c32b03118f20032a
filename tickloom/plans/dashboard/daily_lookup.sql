SELECT sensor_id, DATE '2024-03-06' AS summary_date, today.* EXCLUDE (sensor_id, summary_date),
       CASE WHEN today.summary_date IS NULL THEN 'pending' ELSE 'ready' END AS status
FROM series_roster LEFT JOIN (FROM stored_summaries WHERE summary_date = DATE '2024-03-06') today USING (sensor_id)
