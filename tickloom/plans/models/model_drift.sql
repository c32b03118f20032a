-- uses: completed_entries
SELECT *, coalesce(round(abs(shift_sigmas), 6) > 3.5, false) AS drifted
FROM (
    SELECT sensor_id, written_at, lag(written_at) OVER w AS previous_at, mean - lag(mean) OVER w AS mean_change,
           mean_change / nullif(sqrt(lag(variance) OVER w), 0) AS shift_sigmas
    FROM completed_entries
    WINDOW w AS (PARTITION BY sensor_id ORDER BY written_at)
)
WHERE previous_at IS NOT NULL
