-- uses: drop_repeated_trades, normalize_quotes, normalize_snapshots
SELECT *, 'trade' AS feed FROM drop_repeated_trades
UNION ALL SELECT *, 'quote' FROM normalize_quotes
UNION ALL SELECT *, 'snapshot' FROM normalize_snapshots
