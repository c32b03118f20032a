-- uses: band_steps
WITH routed AS (
    SELECT seq, route, received_at, released_at FROM hold_and_release JOIN decode_ticks USING (seq)
), moments AS (
    SELECT received_at AS moment, unnest(['pre', 'post']) AS band, NULL::BOOLEAN AS ok,
           (route <> 'overflow')::INT AS buffered, (route = 'overflow')::INT AS overflow
    FROM routed WHERE route IN ('held', 'released', 'overflow')
    UNION ALL
    SELECT coalesce(released_at, routed.received_at), unnest(['pre', 'post']), unnest([pre_ok, post_ok]),
           -(route = 'released')::INT, 0
    FROM routed JOIN band_steps USING (seq) WHERE gated
), totals AS (
    SELECT band, report_at, (sum(count(*) FILTER (ok)) OVER so_far)::BIGINT AS accepted,
           (sum(count(*) FILTER (NOT ok)) OVER so_far)::BIGINT AS filtered,
           (sum(sum(buffered)) OVER so_far)::BIGINT AS buffered, (sum(sum(overflow)) OVER so_far)::BIGINT AS overflow
    FROM (SELECT *, time_bucket(INTERVAL 30 SECOND, moment) + INTERVAL 30 SECOND AS report_at FROM moments)
    GROUP BY band, report_at
    WINDOW so_far AS (PARTITION BY band ORDER BY report_at)
)
SELECT *, 100 * accepted / nullif(accepted + filtered, 0) AS accept_pct FROM totals
