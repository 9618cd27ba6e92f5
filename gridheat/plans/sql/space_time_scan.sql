WITH $city_pickups,
days AS (SELECT x, y, pickup_date AS d, count(*) AS n FROM study_pickups GROUP BY ALL),
offsets AS (
  SELECT radius::INTEGER AS radius, dx, dy
  FROM range(3) AS r(radius), range(-2, 3) AS i(dx), range(-2, 3) AS j(dy)
  WHERE abs(dx) <= radius AND abs(dy) <= radius
),
lengths AS (
  SELECT n_days::INTEGER AS n_days, dt::INTEGER AS dt FROM range(1, 4) AS l(n_days), range(3) AS t(dt) WHERE dt < n_days
),
members AS MATERIALIZED (
  SELECT x, y, d, radius, n_days, x + dx AS nx, y + dy AS ny, d + dt AS nd FROM days, offsets, lengths
),
inside AS (
  SELECT m.x, m.y, m.d, radius, n_days, sum(n)::BIGINT AS c
  FROM members AS m JOIN days AS o ON o.x = nx AND o.y = ny AND o.d = nd GROUP BY ALL
),
areas AS (SELECT x - dx AS x, y - dy AS y, radius, sum(n) AS a FROM days, offsets GROUP BY ALL),
spans AS (SELECT d - dt AS d, n_days, sum(n) AS b FROM days, lengths GROUP BY ALL),
candidates AS (
  SELECT inside.*, t, a * b / t AS e
  FROM inside JOIN areas USING (x, y, radius) JOIN spans USING (d, n_days), (SELECT count(*) AS t FROM study_pickups)
)
SELECT date_trunc('month', d)::DATE AS month_start, d AS start_date, x, y, radius, n_days,
       c AS n_points, e AS expected, c * ln(c / e) + (t - c) * ln((t - c) / (t - e)) AS llr
FROM candidates WHERE c > e
QUALIFY row_number() OVER (PARTITION BY month_start ORDER BY llr DESC, radius, n_days, d, x, y) = 1
