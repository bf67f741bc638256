WITH readings AS (
    SELECT last_day(valid_time) AS month, received_at >= TIMESTAMP '2026-03-01' AS is_late,
        floor((round(latitude * 10000) + 500) / 1000) / 10 AS lat,
        floor((round(longitude * 10000) + 500) / 1000) / 10 AS lon
    FROM land_grid
), latest_light AS MATERIALIZED $light_grid_upsert, latest_land AS MATERIALIZED $land_grid_upsert,
fresh AS (
    WITH light_grid AS (FROM latest_light), land_grid AS (FROM latest_land)
    FROM $agro_climate_matrix_aligned
)
SELECT *,
    EXISTS (FROM readings WHERE is_late AND readings.lat = fresh.lat AND readings.lon = fresh.lon)
    OR EXISTS (SELECT month FROM readings GROUP BY month HAVING bool_and(is_late)) AS recomputed
FROM fresh
