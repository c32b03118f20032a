-- uses: band_steps
WITH outcomes AS (
    SELECT unnest(['pre', 'post']) AS band, unnest([pre_ok, post_ok]) AS ok, routed.sensor_id, route
    FROM hold_and_release routed LEFT JOIN (FROM band_steps WHERE gated) USING (seq)
    WHERE route NOT IN ('invalid', 'skipped')
)
SELECT band, sensor_id, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS filtered,
       count(*) FILTER (route = 'held') AS buffered, count(*) FILTER (route = 'overflow') AS overflow,
       100 * accepted / nullif(accepted + filtered, 0) AS accept_pct
FROM (
    FROM outcomes
    UNION ALL BY NAME SELECT * EXCLUDE (sensor_id) FROM outcomes
    UNION ALL BY NAME SELECT unnest(['pre', 'post']) AS band
)
GROUP BY 1, 2
