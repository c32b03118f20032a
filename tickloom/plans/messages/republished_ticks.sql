-- The fields of the messages that a replay of the archive publishes.
-- uses: timed_rows
SELECT sensor_id, coalesce(display_name, 'Unknown') AS crypto_name, price, price AS temp, time_text,
       feed AS source, '2024-03-06T18:00:00' AS ingestion_time
FROM timed_rows LEFT JOIN series_roster USING (sensor_id)
WHERE usable AND NOT is_landed
