-- Model entries with their gaps filled.
SELECT sensor_id, make_timestamp(epoch_us(written_at)) AS written_at,
       CASE WHEN n > 0 THEN n ELSE 0 END AS n,
       CASE WHEN isfinite(mean) THEN mean ELSE 0 END AS mean,
       CASE WHEN isfinite(variance) THEN greatest(variance, 0)
            WHEN isfinite(std_dev) THEN std_dev * std_dev
            ELSE 0 END AS variance
FROM model_entries
