-- uses: staleness, minute_means, daily_lookup, read_counters
SELECT sensor_id, ticker, staleness.status, price AS latest_price, staleness_ms, coalesce(points, 0) AS trend_points,
       daily_lookup.status AS daily_status, mean_price, daily_change_pct, avg_rsi, tick_count,
       total_clean, total_discarded, total_processed
FROM staleness
JOIN latest_value USING (sensor_id)
JOIN daily_lookup USING (sensor_id)
JOIN read_counters ON stats_date = summary_date
LEFT JOIN (SELECT sensor_id, count(*) AS points FROM minute_means GROUP BY 1) USING (sensor_id)
