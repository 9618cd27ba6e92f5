lon BETWEEN x1 AND x2 AND lat BETWEEN y1 AND y2
