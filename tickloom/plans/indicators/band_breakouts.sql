-- uses: bollinger_bands
SELECT seq, sensor_id, ts, price,
       CASE WHEN std_dev = 0 THEN NULL
            WHEN price > upper_band THEN 'above'
            WHEN price < lower_band THEN 'below' END AS side,
       upper_band, lower_band
FROM bollinger_bands
QUALIFY side IS NOT NULL AND side IS DISTINCT FROM lag(side) OVER (PARTITION BY sensor_id ORDER BY ts, seq)
