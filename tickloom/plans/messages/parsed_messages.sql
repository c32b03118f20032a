-- Every message with the tick fields that can be read from it.
SELECT * EXCLUDE (amount),
       CASE WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(time_text AS TIMESTAMP) END AS ts,
       CASE WHEN json_type(amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(amount AS DOUBLE))
            THEN try_cast(amount AS DOUBLE) END AS price
FROM (
    SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, body,
           CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS doc,
           doc ->> '$.sensor_id' AS sensor_id, doc ->> '$.timestamp' AS time_text, doc ->> '$.source' AS feed,
           coalesce(json_type(doc, '$.temp'), 'NULL') <> 'NULL' AS has_temp,
           CASE WHEN has_temp THEN json_extract(doc, '$.temp') ELSE json_extract(doc, '$.price') END AS amount
    FROM tick_messages
)
