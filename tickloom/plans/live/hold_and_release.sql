-- uses: decode_ticks, ema_seed
WITH sorted_out AS (
    SELECT seq, tick.received_at, sensor_id, modelled_at,
           CASE WHEN sensor_id IS NULL THEN 'invalid'
                WHEN coalesce(tick.received_at < (SELECT min(modelled_at) FROM ema_seed), true) THEN 'skipped'
                WHEN tick.received_at >= modelled_at THEN 'direct' END AS at_once
    FROM tick_messages LEFT JOIN decode_ticks tick USING (seq) LEFT JOIN ema_seed USING (sensor_id)
)
SELECT seq, sensor_id,
       CASE WHEN at_once IS NOT NULL THEN at_once
            WHEN row_number() OVER (PARTITION BY sensor_id, at_once ORDER BY received_at, seq) > 1000 THEN 'overflow'
            WHEN modelled_at IS NULL THEN 'held'
            ELSE 'released' END AS route,
       CASE WHEN route = 'released' THEN modelled_at END AS released_at
FROM sorted_out
