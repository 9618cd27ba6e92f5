WITH $zones
SELECT zone_id, rectangle, x1, y1, x2, y2 FROM bounded WHERE x1 IS NOT NULL
