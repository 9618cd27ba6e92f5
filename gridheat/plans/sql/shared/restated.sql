originals AS (SELECT DISTINCT trip_id, pickup_time, pickup_point FROM trips),
winners AS (
  SELECT *, translate(trim(change_kind, ' '), 'AMENDVOI', 'amendvoi') AS kind
  FROM trip_corrections
  WHERE trip_id IS NOT NULL AND kind IN ('amend', 'void')
  QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY issued_at DESC NULLS LAST, correction_id DESC) = 1
),
restated AS (
  SELECT *, 'original' AS origin FROM originals ANTI JOIN winners USING (trip_id)
  UNION ALL
  SELECT trip_id, pickup_time, pickup_point, if(trip_id IN (SELECT trip_id FROM trips), 'amended', 'added')
  FROM winners WHERE kind = 'amend'
)
