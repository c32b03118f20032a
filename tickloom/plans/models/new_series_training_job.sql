-- uses: current_model, new_series, model_training_job
SELECT sensor_id, 'kept' AS origin, n, mean, variance FROM current_model
UNION ALL
SELECT sensor_id, CASE WHEN n IS NULL THEN 'waiting' ELSE 'trained' END, n, mean, std_dev * std_dev
FROM new_series LEFT JOIN model_training_job USING (sensor_id)
