-- From `records`, which have a point_text and a time_text.
parsed AS (
  SELECT * EXCLUDE (numbers),
         CASE WHEN numbers[2] IS NOT NULL THEN numbers[1] END AS lon,
         CASE WHEN numbers[1] IS NOT NULL THEN numbers[2] END AS lat,
         $time AS pickup_ts
  FROM (SELECT *, $point_numbers AS numbers FROM records)
),
points AS (SELECT * FROM parsed WHERE lon IS NOT NULL),
pickups AS (SELECT * FROM points WHERE pickup_ts IS NOT NULL)
