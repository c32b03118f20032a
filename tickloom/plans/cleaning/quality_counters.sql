-- uses: verdicts, stored_counters
SELECT *, total_clean + total_discarded AS total_processed
FROM (
    SELECT stats_date, (clean + coalesce(summarised, 0))::BIGINT AS total_clean,
           discarded + coalesce(total_discarded, 0) AS total_discarded
    FROM (
        SELECT coalesce(ts, landed_at)::DATE AS stats_date,
               count(*) FILTER (status = 'accepted' AND NOT calibration AND sensor_id <> '') AS clean,
               count(*) FILTER (status <> 'accepted') AS discarded
        FROM verdicts GROUP BY 1
    )
    LEFT JOIN (
        SELECT summary_date AS stats_date, sum(tick_count) AS summarised
        FROM stored_summaries WHERE sensor_id <> '' AND tick_count > 0 GROUP BY 1
    ) USING (stats_date)
    LEFT JOIN stored_counters USING (stats_date)
)
