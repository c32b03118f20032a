-- uses: completed_entries
SELECT * FROM completed_entries QUALIFY written_at = max(written_at) OVER (PARTITION BY sensor_id)
