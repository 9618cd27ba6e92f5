-- From `events`, which have a group g, lon, lat, z, a weight, and the size and bounds of their grid.
cube AS (
  SELECT g, min_x, max_x, min_y, max_y, min_z, max_z, wraps,
         floor(lon / cell_size)::INTEGER AS x, floor(lat / cell_size)::INTEGER AS y, z::INTEGER AS z,
         sum(weight)::BIGINT AS n_points
  FROM events
  WHERE floor(lon / cell_size) BETWEEN min_x AND max_x AND floor(lat / cell_size) BETWEEN min_y AND max_y
    AND z BETWEEN min_z AND max_z
  GROUP BY ALL
),
moments AS (
  SELECT g, max((max_x + 1e0 - min_x) * (max_y + 1e0 - min_y) * (max_z + 1e0 - min_z)) AS n,
         sum(n_points) / n AS mean, sqrt(sum(n_points * n_points) / n - mean * mean) AS sd
  FROM cube GROUP BY g
),
block_members AS MATERIALIZED (
  SELECT cube.*, x + dx AS nx, y + dy AS ny, if(wraps, (z + dz + max_z + 1) % (max_z + 1), z + dz) AS nz
  FROM cube, range(-1, 2) AS i(dx), range(-1, 2) AS j(dy), range(-1, 2) AS k(dz)
  WHERE nx BETWEEN min_x AND max_x AND ny BETWEEN min_y AND max_y AND nz BETWEEN min_z AND max_z
),
blocks AS (
  SELECT a.g, a.x, a.y, a.z, a.n_points, sum(b.n_points)::BIGINT AS w, count(*)::INTEGER AS k
  FROM block_members AS a LEFT JOIN cube AS b ON b.g = a.g AND b.x = nx AND b.y = ny AND b.z = nz
  GROUP BY ALL
),
scored AS (SELECT *, $gi_star AS score FROM blocks JOIN moments USING (g)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY g ORDER BY score DESC, x DESC, y, z DESC) AS pos FROM scored)
