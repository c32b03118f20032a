-- uses: summarised_days
WITH touched AS (SELECT DISTINCT ts::DATE FROM timed_rows WHERE usable AND archive_date = DATE '2024-03-06')
SELECT * EXCLUDE (is_landed), true AS rebuilt
FROM summarised_days WHERE NOT is_landed AND summary_date IN (FROM touched)
UNION ALL
SELECT * EXCLUDE (processed_at), false FROM stored_summaries WHERE summary_date NOT IN (FROM touched)
