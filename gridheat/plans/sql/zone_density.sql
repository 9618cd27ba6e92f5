WITH $trips, $zones,
counted AS (SELECT zone_id, area, count(lon) AS n FROM boxes LEFT JOIN points ON $inside GROUP BY ALL)
SELECT zone_id, zone_file, coalesce(n, 0) AS n_points, area, n / nullif(area, 0) AS density,
       rank() OVER (PARTITION BY zone_file ORDER BY coalesce(n, 0) DESC) AS heat_rank
FROM zones LEFT JOIN counted USING (zone_id)
