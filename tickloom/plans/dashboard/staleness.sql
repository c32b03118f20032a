-- uses: latest_value
SELECT sensor_id, ticker, status, ts AS newest_ts,
       greatest((epoch_us(TIMESTAMP '2024-03-06 18:00:00') - epoch_us(ts)) // 1000, 0) AS staleness_ms
FROM series_roster JOIN latest_value USING (sensor_id)
