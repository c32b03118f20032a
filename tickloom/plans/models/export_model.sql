-- uses: current_model
SELECT sensor_id, n, round(mean, 6) AS mean, round(sqrt(variance), 6) AS std_dev, round(variance, 6) AS variance
FROM current_model
