-- uses: band_steps
SELECT sensor_id, count(*) AS ticks, width,
       count(*) FILTER (abs(price - pre_m) > width * sqrt(pre_v)) AS rejected_pre,
       count(*) FILTER (abs(price - m) > width * sqrt(v)) AS rejected_post
FROM (SELECT *, unnest([2, 2.5, 2.9, 3.5, 5]::DOUBLE[]) AS width FROM band_steps WHERE NOT gated)
GROUP BY sensor_id, width
