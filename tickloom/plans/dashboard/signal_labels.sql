-- uses: finite_summaries
SELECT sensor_id, summary_date,
       CASE WHEN daily_change >= 0 THEN 'positive' WHEN daily_change < 0 THEN 'negative' END AS change_label,
       CASE WHEN avg_rsi > 70 THEN 'positive' WHEN avg_rsi < 30 THEN 'negative' ELSE 'neutral' END AS rsi_label,
       coalesce(avg_momentum, 0) AS momentum_pct,
       CASE WHEN momentum_pct >= 0 THEN 'positive' ELSE 'negative' END AS momentum_label
FROM finite_summaries
