-- uses: parsed_messages
SELECT seq, received_at, sensor_id, ts, price, feed
FROM parsed_messages
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL
