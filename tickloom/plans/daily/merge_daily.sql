-- uses: daily_summary, finite_summaries
WITH earlier AS (
    SELECT * REPLACE (greatest(tick_count, 0) AS tick_count, coalesce(avg_rsi, 50) AS avg_rsi) FROM finite_summaries
), run AS (
    SELECT * FROM daily_summary WHERE sensor_id <> ''
)
SELECT * FROM run ANTI JOIN earlier USING (sensor_id, summary_date)
UNION ALL BY NAME
SELECT * FROM earlier ANTI JOIN run USING (sensor_id, summary_date)
UNION ALL BY NAME
SELECT * EXCLUDE (share, opening)
FROM (
    SELECT sensor_id, summary_date, n.tick_count / (o.tick_count + n.tick_count) AS share,
           coalesce(o.open_price, n.open_price) AS opening, opening AS open_price, n.close_price,
           least(o.min_price, n.min_price) AS min_price, greatest(o.max_price, n.max_price) AS max_price,
           coalesce(o.mean_price * (1 - share) + n.mean_price * share, n.mean_price) AS mean_price,
           coalesce(o.volatility * (1 - share) + n.volatility * share, o.volatility, n.volatility) AS volatility,
           o.tick_count + n.tick_count AS tick_count, o.avg_rsi * (1 - share) + n.avg_rsi * share AS avg_rsi,
           n.bollinger_upper, n.bollinger_lower,
           coalesce(o.avg_momentum * (1 - share) + n.avg_momentum * share, n.avg_momentum) AS avg_momentum,
           n.close_price - opening AS daily_change,
           CASE WHEN opening > 0 THEN 100 * (n.close_price - opening) / opening
                ELSE n.daily_change_pct END AS daily_change_pct
    FROM earlier o JOIN run n USING (sensor_id, summary_date)
)
