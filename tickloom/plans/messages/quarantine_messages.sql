-- uses: decode_ticks
SELECT seq, received_at,
       CASE WHEN coalesce(body, '') = '' THEN 'empty'
            WHEN doc IS NULL THEN 'malformed'
            WHEN sensor_id IS NULL THEN 'no_series'
            WHEN ts IS NULL THEN 'bad_time'
            ELSE 'bad_price' END AS reason,
       body
FROM parsed_messages ANTI JOIN decode_ticks USING (seq)
