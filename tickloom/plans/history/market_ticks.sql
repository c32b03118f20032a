-- The landed ticks that feed indicators and summaries.
-- uses: timed_rows
SELECT seq, sensor_id, ts, price FROM timed_rows WHERE is_landed AND usable AND NOT calibration
