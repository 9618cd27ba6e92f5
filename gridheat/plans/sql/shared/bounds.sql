-- From `shapes`, which have a rectangle text.
bounded AS (
  SELECT * EXCLUDE (numbers, n), n[1] AS x1, n[2] AS y1, n[3] AS x2, n[4] AS y2
  FROM (
    SELECT *, list_transform(string_split(rectangle, ',')[1:4], lambda field: $number) AS numbers,
           CASE WHEN list_count(numbers) = 4 THEN numbers END AS n
    FROM shapes
  )
),
boxes AS (SELECT *, (x2 - x1) * (y2 - y1) AS area FROM bounded WHERE x1 <= x2 AND y1 <= y2)
