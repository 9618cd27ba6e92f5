WITH $monthly_map_scores,
members AS MATERIALIZED (
  SELECT x, y, month, (DATE '2009-01-01' + to_months(month::INTEGER))::DATE AS g, x + dx AS nx, y + dy AS ny
  FROM (SELECT DISTINCT x, y FROM cube), range(48) AS m(month), range(-1, 2) AS i(dx), range(-1, 2) AS j(dy)
  WHERE nx BETWEEN -7450 AND -7370 AND ny BETWEEN 4050 AND 4090
),
all_blocks AS (
  SELECT a.x, a.y, month, a.g, count(*) AS k, coalesce(sum(n_points), 0) AS w
  FROM members AS a LEFT JOIN cube AS b ON b.g = a.g AND b.x = nx AND b.y = ny
  GROUP BY ALL
),
months AS MATERIALIZED (
  SELECT x, y, month, $gi_star AS score, if(abs(score) > 1.96, sign(score), 0) AS state
  FROM all_blocks LEFT JOIN moments USING (g)
),
trends AS (
  SELECT x, y, sum(if(abs(b.score - a.score) < 1e-9, 0, sign(b.score - a.score)))::INTEGER AS s
  FROM months AS a JOIN months AS b USING (x, y) WHERE a.month < b.month
  GROUP BY x, y
),
places AS (
  SELECT x, y, count_if(state > 0)::INTEGER AS hot_months, count_if(state < 0)::INTEGER AS cold_months,
         CASE WHEN hot_months >= 44 THEN 1 WHEN cold_months >= 44 THEN -1 ELSE arg_max(state, month) END AS side,
         if(side > 0, hot_months, cold_months) AS alike,
         if(side > 0, min(month) FILTER (state > 0), min(month) FILTER (state < 0)) AS since
  FROM months GROUP BY x, y
)
SELECT x, y, hot_months, cold_months, s, ['cold', 'none', 'hot'][side + 2] AS kind,
       CASE WHEN side = 0 THEN 'none'
            WHEN alike >= 44 AND state <> side THEN 'historical'
            WHEN alike >= 44 AND side * s > 221 THEN 'intensifying'
            WHEN alike >= 44 AND abs(s) > 221 THEN 'diminishing'
            WHEN alike >= 44 THEN 'persistent'
            WHEN hot_months > 0 AND cold_months > 0 THEN 'oscillating'
            WHEN alike = 1 THEN 'new'
            WHEN since + alike = 48 THEN 'consecutive'
            ELSE 'sporadic' END AS pattern
FROM places JOIN trends USING (x, y) JOIN (FROM months WHERE month = 47) USING (x, y)
