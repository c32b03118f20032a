-- uses: decode_ticks
SELECT seq, sensor_id, price,
       100 - 100 / (1 + coalesce(sum(gain) OVER short / nullif(sum(loss) OVER short, 0), 100)) AS rsi,
       avg(price) OVER long + 2 * list_stddev_samp(list(price) OVER long) AS upper_band,
       avg(price) OVER long - 2 * list_stddev_samp(list(price) OVER long) AS lower_band,
       CASE WHEN base > 0 THEN 100 * (price - base) / base ELSE 0 END AS momentum
FROM (
    SELECT *, greatest(price - lag(price) OVER w, 0) AS gain, greatest(lag(price) OVER w - price, 0) AS loss,
           lag(price, 10) OVER w AS base
    FROM decode_ticks
    WINDOW w AS (PARTITION BY sensor_id ORDER BY seq)
)
WINDOW short AS (PARTITION BY sensor_id ORDER BY seq ROWS 14 PRECEDING),
       long AS (PARTITION BY sensor_id ORDER BY seq ROWS 20 PRECEDING)
