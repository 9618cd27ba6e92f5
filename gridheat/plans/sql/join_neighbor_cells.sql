WITH $folded_scores
SELECT a.x, a.y, a.z, b.x AS nx, b.y AS ny, b.z AS nz, b.n_points AS neighbor_points
FROM cube AS a JOIN cube AS b ON b.x BETWEEN a.x - 1 AND a.x + 1 AND abs(a.y - b.y) <= 1 AND abs(a.z - b.z) <= 1
