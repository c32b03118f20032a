-- The stored summaries of named series, with null in place of figures that are not finite.
SELECT sensor_id, summary_date, tick_count,
       CASE WHEN isfinite(COLUMNS('.*_price|volatility|avg_.*|bollinger_.*|daily_change.*'))
            THEN COLUMNS('.*_price|volatility|avg_.*|bollinger_.*|daily_change.*') END AS "\0"
FROM stored_summaries
WHERE sensor_id <> ''
