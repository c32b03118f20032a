SELECT sensor_id, make_timestamp(epoch_us(written_at)) AS modelled_at, coalesce(n, 100) AS n,
       CASE WHEN isfinite(mean) THEN mean ELSE 0 END AS mean,
       CASE WHEN isfinite(std_dev) AND std_dev <> 0 THEN std_dev * std_dev ELSE 1e6 END AS variance
FROM model_entries
QUALIFY written_at = min(written_at) OVER (PARTITION BY sensor_id)
