-- uses: timed_rows
SELECT sensor_id, count(*) AS landed_rows, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       sensor_id IN (SELECT sensor_id FROM series_roster) AS in_roster
FROM timed_rows ANTI JOIN model_entries USING (sensor_id)
WHERE is_landed AND sensor_id IS NOT NULL
GROUP BY sensor_id
