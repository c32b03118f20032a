-- The moving state before and after each tick: once over all ticks, and once (gated) over those the gate admits.
-- uses: hold_and_release
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT false AS gated, *, row_number() OVER (PARTITION BY sensor_id ORDER BY seq) AS place FROM decode_ticks
    UNION ALL
    SELECT true, *, row_number() OVER (PARTITION BY sensor_id ORDER BY received_at, seq)
    FROM decode_ticks WHERE seq IN (SELECT seq FROM hold_and_release WHERE route IN ('direct', 'released'))
), walk AS (
    SELECT unnest([false, true]) AS gated, sensor_id, 0::BIGINT AS place, n, mean AS m, variance AS v,
           NULL::DOUBLE AS pre_m, NULL::DOUBLE AS pre_v
    FROM ema_seed
    UNION ALL
    SELECT q.gated, q.sensor_id, q.place, n + 1, a * price + (1 - a) * m,
           greatest((1 - a) * (v + a * (price - m) ^ 2), 0.0001), m, v
    FROM (SELECT *, (CASE WHEN n > 20 THEN 0.1 ELSE 0.5 END)::DOUBLE AS a FROM walk) w
    JOIN queue q ON q.gated = w.gated AND q.sensor_id = w.sensor_id AND q.place = w.place + 1
)
SELECT *, abs(price - pre_m) <= 3.5 * sqrt(pre_v) AS pre_ok, abs(price - m) <= 3.5 * sqrt(v) AS post_ok
FROM queue JOIN walk USING (gated, sensor_id, place)
