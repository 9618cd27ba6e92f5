WITH $zone_counts
SELECT pos, rectangle, no_of_points FROM zone_counts
