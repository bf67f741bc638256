WITH home AS (SELECT * FROM light_grid WHERE lat BETWEEN 47 AND 55 AND lon BETWEEN 5 AND 15)
SELECT time, lat, lon, DLI
FROM (WITH light_grid AS (SELECT * FROM home) SELECT * FROM $daily_light_integral)
