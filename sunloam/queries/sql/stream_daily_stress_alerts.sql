WITH days AS (
    SELECT lat, lon, valid_time::DATE AS valid_date,
        max(t2m) - 273.15 AS max_temp,
        min(t2m) - 273.15 AS min_temp,
        min(swvl2) AS min_swvl2,
        coalesce(max_temp > 35, false) AS heat_alert,
        coalesce(min_temp < 5, false) AS cold_alert,
        coalesce(min_swvl2 < 0.15, false) AS drought_alert
    FROM $land_readings
    WHERE received_at <= valid_time + INTERVAL 720 HOURS
    GROUP BY lat, lon, valid_date
)
SELECT * FROM days WHERE heat_alert OR cold_alert OR drought_alert
