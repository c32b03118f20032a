-- uses: timed_rows
WITH periods AS (
    SELECT sensor_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, list(price) AS prices,
           avg(price) AS mean, stddev_samp(price) AS std_dev, count(*) >= 10 AND min(price) < max(price) AS is_fit
    FROM timed_rows WHERE is_landed AND usable GROUP BY 1, 2
)
SELECT tested.sensor_id, tested.window_start, len(tested.prices) AS ticks,
       trained.window_start AS trained_on, trained.mean, trained.std_dev,
       CASE WHEN trained.is_fit
            THEN len(list_filter(tested.prices, lambda p: abs(p - trained.mean) > 3 * trained.std_dev)) END AS anomalies
FROM periods tested ASOF LEFT JOIN (FROM periods WHERE is_fit) trained
  ON tested.sensor_id = trained.sensor_id AND tested.window_start > trained.window_start
