-- uses: finite_summaries, served_prices
WITH earlier AS (
    SELECT finite_summaries.* REPLACE (greatest(finite_summaries.tick_count, 0) AS tick_count),
           CASE WHEN regexp_full_match(processed_at, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
                THEN try_cast(processed_at[:-2] AS TIMESTAMP) END AS cutoff
    FROM finite_summaries JOIN stored_summaries USING (sensor_id, summary_date)
), fresh AS (
    SELECT sensor_id, summary_date, arg_min(price, ts) AS opening, arg_max(price, ts) AS closing, min(price) AS lowest,
           max(price) AS highest, sum(price) AS total, count(*) AS ticks
    FROM (SELECT *, ts::DATE AS summary_date FROM served_prices WHERE sensor_id <> '' AND isfinite(price))
    LEFT JOIN earlier USING (sensor_id, summary_date)
    WHERE tick_count IS NULL OR ts > cutoff
    GROUP BY 1, 2
)
SELECT sensor_id, summary_date, coalesce(open_price, opening) AS open_price,
       coalesce(closing, close_price) AS close_price, least(min_price, lowest) AS min_price,
       greatest(max_price, highest) AS max_price,
       coalesce((mean_price * tick_count + total) / (tick_count + ticks), total / ticks, mean_price) AS mean_price,
       coalesce(tick_count, 0) + coalesce(ticks, 0) AS tick_count, coalesce(ticks, 0) AS live_ticks
FROM earlier FULL JOIN fresh USING (sensor_id, summary_date)
