WITH $zone_counts
SELECT pos, '"' || replace(rectangle, '"', '""') || '",' || no_of_points AS line FROM zone_counts
