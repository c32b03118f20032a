-- The daily summaries of the landed ticks and, apart from them, of the archived ticks.
-- uses: timed_rows
WITH stepped AS (
    SELECT is_landed, sensor_id, ts::DATE AS summary_date, price, row_number() OVER w AS place,
           greatest(price - lag(price) OVER w, 0) AS gain, greatest(lag(price) OVER w - price, 0) AS loss,
           lag(price, 10) OVER w AS base
    FROM timed_rows
    WHERE usable AND NOT calibration
    WINDOW w AS (PARTITION BY is_landed, sensor_id, ts::DATE ORDER BY ts, seq, feed NULLS FIRST, price)
), framed AS (
    SELECT *, coalesce(sum(gain) OVER short / nullif(sum(loss) OVER short, 0), 100) AS rs,
           avg(price) OVER long AS sma, list_stddev_samp(list(price) OVER long) AS spread
    FROM stepped
    WINDOW short AS (PARTITION BY is_landed, sensor_id, summary_date ORDER BY place ROWS 14 PRECEDING),
           long AS (PARTITION BY is_landed, sensor_id, summary_date ORDER BY place ROWS 20 PRECEDING)
)
SELECT is_landed, sensor_id, summary_date, arg_min(price, place) AS open_price, arg_max(price, place) AS close_price,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price, stddev_samp(price) AS volatility,
       count(*) AS tick_count, avg(100 - 100 / (1 + rs)) AS avg_rsi,
       avg(sma + 2 * spread) AS bollinger_upper, avg(sma - 2 * spread) AS bollinger_lower,
       avg(CASE WHEN base > 0 THEN 100 * (price - base) / base ELSE 0 END) AS avg_momentum,
       close_price - open_price AS daily_change,
       CASE WHEN open_price > 0 THEN 100 * daily_change / open_price ELSE 0 END AS daily_change_pct
FROM framed
GROUP BY 1, 2, 3
