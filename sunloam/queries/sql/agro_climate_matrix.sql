WITH solar AS (
    SELECT * REPLACE (round_even(lat * 10, 0) / 10 AS lat, round_even(lon * 10, 0) / 10 AS lon)
    FROM $solar_features
    WHERE time >= '2025-01-31'
), climate AS (
    SELECT * REPLACE (
        time + INTERVAL 1 DAY AS time,
        round_even(lat * 10, 0) / 10 AS lat,
        round_even(lon * 10, 0) / 10 AS lon
    )
    FROM $climate_features
)
SELECT * REPLACE (
    first_value(Temp_Gradient IGNORE NULLS) OVER onward AS Temp_Gradient,
    first_value(SWVL1_Gradient IGNORE NULLS) OVER onward AS SWVL1_Gradient,
    first_value(SWVL2_Gradient IGNORE NULLS) OVER onward AS SWVL2_Gradient
)
FROM solar
JOIN climate USING (time, lat, lon)
WINDOW onward AS (
    PARTITION BY lat, lon ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)
