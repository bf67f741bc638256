WITH cells AS (
    SELECT lat, lon, count(par) AS observed_months, count(par) > 0 AS cell_observed
    FROM $coarsen_light_grid
    GROUP BY ALL
)
SELECT *,
    bool_or(cell_observed) OVER (PARTITION BY lat) AS lat_observed,
    bool_or(cell_observed) OVER (PARTITION BY lon) AS lon_observed,
    coalesce(
        lat >= min(lat) FILTER (cell_observed) OVER ()
        AND lat <= max(lat) FILTER (cell_observed) OVER ()
        AND lon >= min(lon) FILTER (cell_observed) OVER ()
        AND lon <= max(lon) FILTER (cell_observed) OVER (),
        false
    ) AS in_footprint
FROM cells
