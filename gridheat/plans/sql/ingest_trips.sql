WITH $lines
SELECT source_file, status, pickup_ts, lon, lat FROM lines WHERE status = 'ok'
UNION ALL
SELECT source_file, status, NULL, NULL, NULL FROM lines WHERE status <> 'ok'
