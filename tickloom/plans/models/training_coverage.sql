-- uses: timed_rows
WITH looked_at AS (
    SELECT lookback_minutes, sensor_id, ts
    FROM (VALUES (5), (15), (60)) lookbacks(lookback_minutes)
    LEFT JOIN (FROM timed_rows WHERE usable AND (is_landed OR archive_date = DATE '2024-03-06'))
           ON ts >= TIMESTAMP '2024-03-06 18:00:00' - to_minutes(lookback_minutes)
)
SELECT *, date_diff('second', first_ts, last_ts) AS coverage_seconds, coalesce(coverage_seconds >= 300, false) AS enough
FROM (
    SELECT lookback_minutes, sensor_id, count(*) AS ticks, min(ts) AS first_ts, max(ts) AS last_ts
    FROM looked_at WHERE ts IS NOT NULL GROUP BY 1, 2
    UNION ALL
    SELECT lookback_minutes, NULL, count(ts), min(ts), max(ts) FROM looked_at GROUP BY 1
)
