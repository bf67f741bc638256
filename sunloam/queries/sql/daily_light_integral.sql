SELECT time, lat, lon, hours AS Daylight_hours, par * hours * 0.0036 AS DLI
FROM $light_cells_with_day_length
QUALIFY lat >= min(lat) FILTER (par IS NOT NULL) OVER ()
    AND lat <= max(lat) FILTER (par IS NOT NULL) OVER ()
    AND lon >= min(lon) FILTER (par IS NOT NULL) OVER ()
    AND lon <= max(lon) FILTER (par IS NOT NULL) OVER ()
