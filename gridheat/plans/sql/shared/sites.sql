shapes AS (SELECT * FROM sites),
$bounds
