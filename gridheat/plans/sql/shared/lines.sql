records AS (
  SELECT source_file, len(fields) AS n_fields, fields[2] AS time_text, fields[6] AS point_text
  FROM (
    SELECT source_file,
           list_transform(regexp_extract_all(raw_line || ';', '("[^"]*"|[^;]*);', 1),
                          lambda field: regexp_replace(field, '^"(.*)"\z', '\1')) AS fields
    FROM trip_lines WHERE trim(raw_line, ' ') <> ''
  )
),
$parsed_records,
lines AS (
  SELECT *, CASE WHEN n_fields < 6 THEN 'short_line' WHEN lon IS NULL THEN 'bad_point'
                 WHEN pickup_ts IS NULL THEN 'bad_time' ELSE 'ok' END AS status
  FROM parsed
)
