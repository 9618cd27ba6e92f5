WITH $zones
SELECT zone_id, x1, y1, x2, y2,
       CASE WHEN x1 IS NULL THEN 'malformed' WHEN x1 > x2 OR y1 > y2 THEN 'inverted'
            WHEN x1 = x2 OR y1 = y2 THEN 'flat' ELSE 'ok' END AS status,
       nullif(count(x1) OVER (PARTITION BY rectangle), 0) AS same_text,
       nullif(count(x1) OVER (PARTITION BY x1, y1, x2, y2), 0) AS same_bounds
FROM bounded
