"""Operators: DataFrame-to-DataFrame transformations.

Shared column conventions:

- *points* have `lon` and `lat`, and *pickups* also have `pickup_ts`, a timestamp without time zone;
- *rectangles* (zones and sites) have the bounds `x1`, `y1`, `x2` and `y2`;
- a *cube* has one row per non-empty grid cell: `x`, `y`, optionally `z`, and `n_points`.

Coordinates and bounds are either finite or null, as guaranteed by the parsers.

`by` lists the grouping columns; each group is analysed independently. Column names that start with
an underscore are reserved for internal use.
"""
