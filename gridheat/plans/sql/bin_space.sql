WITH $trips
SELECT trip_id, $cell_x AS x, $cell_y AS y FROM points
