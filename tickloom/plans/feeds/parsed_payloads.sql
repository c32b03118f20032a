-- Payloads with their JSON object, or null if they hold none.
SELECT seq, make_timestamp(epoch_us(received_at)) AS received_at, feed, symbol,
       CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN payload::JSON END AS doc
FROM feed_payloads
