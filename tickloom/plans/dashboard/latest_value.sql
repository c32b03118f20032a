-- uses: served_prices
SELECT sensor_id, coalesce(display_name, 'Unknown') AS display_name,
       CASE WHEN ts IS NULL THEN 'NO_DATA' ELSE 'ONLINE' END AS status, ts, price
FROM series_roster LEFT JOIN served_prices USING (sensor_id)
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC) = 1
