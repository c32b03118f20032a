-- uses: minute_means
SELECT sensor_id, minute_start, mean_price,
       CASE WHEN max(minute_start) OVER w - min(minute_start) OVER w < INTERVAL 12 HOUR THEN min(minute_start) OVER w
            ELSE max(minute_start) OVER w - INTERVAL 12 HOUR END AS window_start,
       window_start + INTERVAL 12 HOUR AS window_end
FROM minute_means
WINDOW w AS (PARTITION BY sensor_id)
QUALIFY minute_start BETWEEN window_start AND window_end
