SELECT nullif(rectangle, '') AS rectangle FROM zones
