-- Pools all accepted prices at once, which must equal pooling them chunk by chunk.
-- uses: verdicts
SELECT sensor_id, n1 + n2 AS n,
       CASE WHEN n2 = 0 THEN m1 ELSE (n1 * m1 + n2 * m2) / (n1 + n2) END AS mean,
       CASE WHEN n2 = 0 THEN v1
            ELSE (n1 * v1 + n2 * v2 + (m2 - m1) ^ 2 * n1 * n2 / (n1 + n2)) / (n1 + n2) END AS variance,
       sqrt(variance) AS std_dev, n2 AS added
FROM (
    SELECT sensor_id, coalesce(max(n), 0) AS n1, coalesce(max(mean), 0) AS m1, coalesce(max(variance), 0) AS v1,
           count(price) AS n2, avg(price) AS m2, var_pop(price) AS v2
    FROM current_model FULL JOIN (FROM verdicts WHERE status = 'accepted') USING (sensor_id)
    GROUP BY sensor_id
)
