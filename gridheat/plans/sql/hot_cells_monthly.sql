WITH $file_scores
SELECT g AS source_file, pos, x, y, z, score FROM ranked WHERE pos <= 50
