-- uses: parsed_messages
SELECT seq, sensor_id, time_text, CASE WHEN has_temp THEN price END AS price, feed,
       coalesce(epoch_us(received_at) < (SELECT epoch_us(min(written_at)) FROM model_entries), true) AS is_calibration
FROM parsed_messages
WHERE doc IS NOT NULL
