WITH $file_scores
SELECT source_file, coalesce(sum(n_points), 0)::BIGINT AS n_points, count(n_points) AS n_occupied,
       coalesce(max(mean), 0) AS mean, coalesce(max(sd), 0) AS sd
FROM (SELECT DISTINCT source_file FROM trips) LEFT JOIN scored ON g = source_file
GROUP BY source_file
