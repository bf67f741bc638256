SELECT (dense_rank() OVER (ORDER BY time) - 1)::INT AS step, time, lat, lon, DLI
FROM $daily_light_integral
QUALIFY step IN (0, 6)
