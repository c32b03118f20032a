-- The landed rows that have a place in a series, with their chunk.
-- uses: timed_rows
SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY ts, seq) - 1) // 200 AS chunk_id
FROM timed_rows
WHERE is_landed AND sensor_id IS NOT NULL AND ts IS NOT NULL
