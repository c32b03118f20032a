-- uses: rsi, momentum
WITH labelled AS (
    SELECT rsi.sensor_id, rsi.ts + INTERVAL 300 SECOND AS due, rsi.price,
           row_number() OVER (PARTITION BY rsi.sensor_id ORDER BY rsi.ts, seq) AS place,
           [CASE WHEN round(rsi.rsi, 6) > 70 THEN 'positive' WHEN round(rsi.rsi, 6) < 30 THEN 'negative'
                 ELSE 'neutral' END,
            CASE WHEN momentum.momentum >= 0 THEN 'positive' ELSE 'negative' END] AS labels
    FROM rsi JOIN momentum USING (seq)
), outcomes AS (
    SELECT sensor_id, ts, arg_min(price, seq) AS outcome FROM market_ticks GROUP BY 1, 2
), tested AS (
    SELECT labelled.sensor_id, unnest(['rsi', 'momentum']) AS indicator, unnest(labels) AS label, price, outcome
    FROM labelled ASOF JOIN outcomes ON labelled.sensor_id = outcomes.sensor_id AND due <= ts
    WHERE place > 14
)
SELECT sensor_id, indicator, label, count(*) AS signals, count(*) FILTER (outcome > price) AS rose,
       count(*) FILTER (outcome < price) AS fell,
       100 * CASE label WHEN 'positive' THEN rose WHEN 'negative' THEN fell END / signals AS hit_pct
FROM tested
GROUP BY 1, 2, 3
