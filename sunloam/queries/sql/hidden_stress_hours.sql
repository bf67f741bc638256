WITH hours AS (
    SELECT last_day(valid_time)::TIMESTAMP AS time, lat, lon, avg(t2m) - 273.15 AS hourly
    FROM $land_readings
    WHERE t2m IS NOT NULL
    GROUP BY valid_time, lat, lon
)
SELECT time, lat, lon,
    t2m - 273.15 AS Temp,
    count(*) AS observed_hours,
    count(*) FILTER (hourly > 35) AS heat_hours,
    count(*) FILTER (hourly < 5) AS cold_hours,
    heat_hours > 0 AND Temp <= 35 AS hidden_heat,
    cold_hours > 0 AND Temp >= 5 AS hidden_cold
FROM $land_monthly_means
JOIN hours USING (time, lat, lon)
GROUP BY time, lat, lon, t2m
