-- uses: decode_ticks, served_prices
SELECT sensor_id, ts, coalesce(written.price, served.price) AS price,
       CASE WHEN served.ts IS NULL THEN 'inserted' WHEN written.ts IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM served_prices served FULL JOIN (
    SELECT sensor_id, date_trunc('millisecond', ts) AS ts, arg_max(price, seq) AS price FROM decode_ticks GROUP BY 1, 2
) written USING (sensor_id, ts)
