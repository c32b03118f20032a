-- uses: verdicts
SELECT sensor_id, time_text, price, feed, archive_date FROM archived_ticks
UNION ALL
SELECT sensor_id, time_text, price, feed, DATE '2024-03-06' FROM verdicts WHERE status = 'accepted'
