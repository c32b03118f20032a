-- uses: timed_rows
SELECT seq, sensor_id, ts, ts::DATE AS event_date, calibration,
       CASE WHEN sensor_id IS NULL THEN 'no_series'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN price IS NULL THEN 'no_price'
            WHEN NOT isfinite(price) THEN 'not_finite'
            ELSE 'ok' END AS reason
FROM timed_rows
WHERE is_landed
