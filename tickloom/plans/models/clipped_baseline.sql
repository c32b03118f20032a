-- uses: timed_rows
WITH RECURSIVE clipping AS (
    SELECT sensor_id, 0 AS rounds, count(*) AS total, list(price) AS prices
    FROM timed_rows WHERE is_landed AND usable GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, rounds + 1, total, list_filter(prices, lambda p: abs(p - centre) <= reach) AS kept
    FROM (SELECT *, list_avg(prices) AS centre, 3.5 * list_stddev_samp(prices) AS reach FROM clipping)
    WHERE len(prices) >= 10 AND list_min(prices) < list_max(prices) AND len(kept) < len(prices)
)
SELECT sensor_id, rounds, total - len(prices) AS removed, len(prices) AS n, list_avg(prices) AS mean,
       coalesce(list_stddev_samp(prices), 0) AS std_dev
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id)
