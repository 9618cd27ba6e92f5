1e-2 AS cell_size, -7450 AS min_x, -7370 AS max_x, 4050 AS min_y, 4090 AS max_y
