WITH grids AS (
    SELECT 'light_grid' AS grid_name, time, lat, lon FROM light_grid
    UNION ALL SELECT 'land_grid', valid_time, latitude, longitude FROM land_grid
    UNION ALL SELECT 'coarsen_light_grid', time, lat, lon FROM $coarsen_light_grid
    UNION ALL SELECT 'daily_light_integral', time, lat, lon FROM $daily_light_integral
    UNION ALL SELECT 'climate_monthly_features', time, lat, lon FROM $climate_monthly_features
), wanted (grid_name) AS (
    VALUES ('light_grid'), ('land_grid'), ('coarsen_light_grid'), ('daily_light_integral'),
        ('climate_monthly_features')
)
SELECT grid_name,
    count(time) AS row_count,
    count(DISTINCT time) AS time_count,
    count(DISTINCT lat) AS lat_count,
    count(DISTINCT lon) AS lon_count,
    lat_count * lon_count AS cell_count,
    min(lat) AS lat_min,
    max(lat) AS lat_max,
    min(lon) AS lon_min,
    max(lon) AS lon_max
FROM wanted
LEFT JOIN grids USING (grid_name)
GROUP BY grid_name
