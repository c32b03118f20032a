-- uses: normalize_trades
SELECT *
FROM normalize_trades
QUALIFY ts IS DISTINCT FROM lag(ts) OVER (PARTITION BY sensor_id ORDER BY seq) AND price IS NOT NULL
