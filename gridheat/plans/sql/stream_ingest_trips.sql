WITH $lines
SELECT source_file, status, count(*) AS n_lines,
       min(pickup_ts) FILTER (status = 'ok') AS first_pickup, max(pickup_ts) FILTER (status = 'ok') AS last_pickup
FROM lines GROUP BY ALL
