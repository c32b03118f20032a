WITH members AS (
    SELECT file_name, make_timestamp(epoch_us(written_at)) AS written_at, unnest(json_keys(doc)) AS sensor_id,
           unnest(json_extract(doc, '$.*')) AS entry, generate_subscripts(json_keys(doc), 1) AS place
    FROM (SELECT *, try_cast(body AS JSON) AS doc FROM model_files)
    WHERE json_type(doc) = 'OBJECT'
), last_members AS (
    SELECT *,
           list_transform(
               json_extract(entry, ['$.mean', '$.std_dev', '$.variance']),
               lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(v AS DOUBLE))
                              THEN try_cast(v AS DOUBLE) END
           ) AS stated
    FROM members
    QUALIFY place = max(place) OVER (PARTITION BY file_name, sensor_id)
)
SELECT file_name, sensor_id, written_at,
       CASE WHEN json_type(entry, '$.count') LIKE '%BIGINT' THEN (entry ->> '$.count')::BIGINT ELSE 0 END AS n,
       coalesce(stated[1], 0) AS mean, coalesce(stated[3], stated[2] * stated[2], 0) AS variance,
       row_number() OVER (PARTITION BY sensor_id ORDER BY written_at DESC, file_name DESC) = 1 AS is_latest
FROM last_members
WHERE json_type(entry) = 'OBJECT'
