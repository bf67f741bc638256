WITH solar AS (
    SELECT * REPLACE (
        date_trunc('month', time)::TIMESTAMP AS time,
        floor((round(lat * 10000) + 500) / 1000) / 10 AS lat,
        floor((round(lon * 10000) + 500) / 1000) / 10 AS lon
    )
    FROM $solar_features_full_extent
), climate AS (
    SELECT * REPLACE (
        date_trunc('month', time)::TIMESTAMP AS time,
        floor((round(lat * 10000) + 500) / 1000) / 10 AS lat,
        floor((round(lon * 10000) + 500) / 1000) / 10 AS lon
    )
    FROM $climate_features_full_extent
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
