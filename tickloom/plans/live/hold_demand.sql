-- uses: hold_and_release
SELECT sensor_id, modelled_at, min(received_at) AS waiting_since, count(*) AS waiting_ticks,
       count(*) FILTER (route = 'overflow') AS lost_ticks,
       greatest(epoch_us(coalesce(modelled_at, '2024-03-06 18:00:00')) - epoch_us(waiting_since), 0) // 1000 AS waited_ms
FROM hold_and_release JOIN decode_ticks USING (seq, sensor_id) LEFT JOIN ema_seed USING (sensor_id)
WHERE route IN ('held', 'released', 'overflow')
GROUP BY 1, 2
