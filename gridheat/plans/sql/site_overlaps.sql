WITH $sites,
pairs AS (
  SELECT a, b, least(a.x2, b.x2) - greatest(a.x1, b.x1) AS width, least(a.y2, b.y2) - greatest(a.y1, b.y1) AS height
  FROM boxes AS a JOIN boxes AS b
    ON a.x1 <= b.x2 AND b.x1 <= a.x2 AND a.y1 <= b.y2 AND b.y1 <= a.y2 AND a.site_id < b.site_id
)
SELECT a.site_id AS site_a, b.site_id AS site_b,
       CASE WHEN a.x1 = b.x1 AND a.y1 = b.y1 AND a.x2 = b.x2 AND a.y2 = b.y2 THEN 'equal'
            WHEN a.x1 <= b.x1 AND a.y1 <= b.y1 AND a.x2 >= b.x2 AND a.y2 >= b.y2 THEN 'nested'
            WHEN a.x1 >= b.x1 AND a.y1 >= b.y1 AND a.x2 <= b.x2 AND a.y2 <= b.y2 THEN 'nested'
            WHEN width = 0 OR height = 0 THEN 'touch' ELSE 'overlap' END AS relation,
       width * height AS shared_area
FROM pairs
