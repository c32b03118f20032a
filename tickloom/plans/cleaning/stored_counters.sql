-- The counters of each date that has a file.
SELECT stats_date, layout, totals[1] AS total_clean, totals[2] AS total_discarded, totals[3] AS total_processed
FROM (
    SELECT try_cast(regexp_extract(file_path, '\d{4}-\d\d-\d\d') AS DATE) AS stats_date,
           CASE WHEN file_path LIKE 'stats%' THEN 'current' ELSE 'old' END AS layout,
           CASE WHEN layout = 'current' THEN body
                ELSE list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '\S'))[1] END AS text,
           list_transform(
               json_extract(try_cast(text AS JSON), ['$.total_clean', '$.total_discarded', '$.total_processed']),
               lambda v: CASE WHEN json_type(v) LIKE '%BIGINT' THEN v::BIGINT END
           ) AS totals
    FROM counter_files
    WHERE regexp_full_match(file_path, 'stats_\d{4}-\d\d-\d\d\.json|date=\d{4}-\d\d-\d\d/part-[^/]*\.json')
    QUALIFY row_number() OVER (PARTITION BY stats_date ORDER BY layout, file_path) = 1
)
