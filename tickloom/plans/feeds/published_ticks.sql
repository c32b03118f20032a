-- The messages that ingest publishes, without the time of publishing.
-- uses: merge_feeds
SELECT seq, symbol, sensor_id, coalesce(display_name, 'Unknown') AS crypto_name, price, price AS temp,
       replace(strftime(ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS time_text, feed AS source
FROM merge_feeds LEFT JOIN series_roster USING (sensor_id)
