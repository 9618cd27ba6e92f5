WITH $zone_counts
SELECT rectangle, no_of_points FROM zone_counts
