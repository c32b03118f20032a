-- Every landed row with its chunk and the learning filter's verdict.
-- uses: chunk_baselines
SELECT landed.*, chunk_id,
       CASE WHEN NOT usable THEN 'incomplete'
            WHEN n >= 10 AND variance > 0 AND abs(price - mean) > 3.5 * sqrt(variance) THEN 'rejected'
            ELSE 'accepted' END AS status
FROM timed_rows landed
LEFT JOIN (SELECT seq, chunk_id FROM chunked_rows) USING (seq)
LEFT JOIN chunk_baselines USING (sensor_id, chunk_id)
WHERE is_landed
