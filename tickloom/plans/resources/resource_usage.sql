-- uses: measured_polls
SELECT * EXCLUDE (rx, tx) FROM measured_polls
