shapes AS (SELECT * FROM zones),
$bounds
