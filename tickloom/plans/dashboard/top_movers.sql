-- uses: finite_summaries
SELECT summary_date, CASE WHEN daily_change_pct > 0 THEN 'gain' ELSE 'loss' END AS direction,
       (row_number() OVER ranking)::INT AS place,
       sensor_id, coalesce(display_name, 'Unknown') AS display_name, daily_change_pct
FROM finite_summaries LEFT JOIN series_roster USING (sensor_id)
WHERE daily_change_pct <> 0
WINDOW ranking AS (PARTITION BY summary_date, daily_change_pct > 0 ORDER BY abs(daily_change_pct) DESC, sensor_id)
QUALIFY place <= 10
