-- uses: stored_counters
SELECT stats_date, coalesce(layout, 'none') AS layout, coalesce(total_clean, 0) AS total_clean,
       coalesce(total_discarded, 0) AS total_discarded, coalesce(total_processed, 0) AS total_processed,
       coalesce(sum(total_discarded) OVER (ORDER BY stats_date), 0)::BIGINT AS discarded_to_date
FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-03-06', INTERVAL 1 DAY))::DATE AS stats_date)
LEFT JOIN stored_counters USING (stats_date)
