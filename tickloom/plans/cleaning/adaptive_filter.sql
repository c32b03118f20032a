-- uses: verdicts
SELECT seq, sensor_id, chunk_id, status FROM verdicts
