-- Landed and archived rows with their event time, and whether they are complete ticks.
SELECT *, coalesce(sensor_id IS NOT NULL AND ts IS NOT NULL AND isfinite(price), false) AS usable
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
                THEN try_cast(time_text AS TIMESTAMP) END AS ts,
           is_calibration IS NOT DISTINCT FROM 'true' AS calibration
    FROM (
        SELECT * REPLACE (make_timestamp(epoch_us(landed_at)) AS landed_at), true AS is_landed FROM landed_ticks
        UNION ALL BY NAME
        SELECT *, false AS is_landed FROM archived_ticks
    )
)
