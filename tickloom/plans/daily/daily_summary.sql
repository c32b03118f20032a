-- uses: summarised_days
SELECT * EXCLUDE (is_landed) FROM summarised_days WHERE is_landed
