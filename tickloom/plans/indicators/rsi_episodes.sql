-- uses: rsi
SELECT sensor_id, arg_min(seq, place) AS first_seq, label, min(ts) AS started_at, max(ts) AS ended_at,
       arg_min(price, place) AS start_price, arg_max(price, place) AS end_price, count(*) AS ticks
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY sensor_id, label ORDER BY place) AS island
    FROM (
        SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) AS place,
               CASE WHEN round(rsi, 6) > 70 THEN 'positive' WHEN round(rsi, 6) < 30 THEN 'negative' END AS label
        FROM rsi
    )
    WHERE place > 14 AND label IS NOT NULL
)
GROUP BY sensor_id, label, island
