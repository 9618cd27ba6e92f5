WITH $monthly_map_scores,
hot AS (
  SELECT x, y, g, year(g) * 12 + month(g) - row_number() OVER (PARTITION BY x, y ORDER BY g) AS run
  FROM scored WHERE score > 1.96
)
SELECT x, y, count(*)::INTEGER AS hot_months, min(g) AS first_month, max(g) AS last_month,
       max(run_length)::INTEGER AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY x, y, run) AS run_length FROM hot)
GROUP BY x, y
