WITH $file_scores, $zones,
checked AS (
  SELECT batch_name, (row_number() OVER (PARTITION BY batch_name ORDER BY task_id) - 1)::INTEGER AS task_index,
         if(regexp_full_match(task_name, '[A-Za-z]+'), lower(task_name), '') AS name, params,
         CASE WHEN name NOT IN ('hotzoneanalysis', 'hotcellanalysis') THEN 'bad_name'
              WHEN len(params) IS DISTINCT FROM if(name = 'hotzoneanalysis', 2, 1) THEN 'bad_params'
              WHEN NOT EXISTS (SELECT 1 FROM trips WHERE source_file = params[1]) THEN 'no_input'
              WHEN len(params) = 2 AND NOT EXISTS (SELECT 1 FROM zones WHERE zone_file = params[2])
                THEN 'no_input'
         END AS problem
  FROM batch_tasks
),
tasks AS (
  SELECT *, if(count(problem) OVER earlier > 0, 'not_run', coalesce(problem, 'done')) AS status
  FROM checked
  WINDOW earlier AS (PARTITION BY batch_name ORDER BY task_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
written AS (
  SELECT batch_name, task_index, row_number() OVER (PARTITION BY batch_name, task_index ORDER BY rectangle) AS pos,
         '"' || replace(rectangle, '"', '""') || '",' || count(*) AS line
  FROM tasks JOIN points ON source_file = params[1] JOIN boxes ON zone_file = params[2] AND $inside
  WHERE status = 'done' AND name = 'hotzoneanalysis'
  GROUP BY batch_name, task_index, rectangle
  UNION ALL
  SELECT batch_name, task_index, pos, concat_ws(',', x, y, z)
  FROM tasks JOIN ranked ON g = params[1]
  WHERE status = 'done' AND name = 'hotcellanalysis' AND pos <= 50
)
SELECT batch_name, task_index, coalesce(pos, 0) AS pos, status, line
FROM tasks LEFT JOIN written USING (batch_name, task_index)
