WITH months AS (
    SELECT *, t2m - 273.15 AS Temp FROM $land_monthly_means JOIN $complete_cells USING (lat, lon)
)
SELECT time, lat, lon,
    Temp,
    Temp - lag(Temp) OVER in_order AS Temp_Gradient,
    Temp - avg(Temp) OVER cell AS Temp_Anomaly,
    (Temp > 35)::BIGINT AS Heat_Stress,
    (Temp < 5)::BIGINT AS Cold_Stress,
    (Temp BETWEEN 18 AND 30)::BIGINT AS Optimal_Temp_Flag,
    stl1 - 273.15 AS SoilTemp_L1,
    stl2 - 273.15 AS SoilTemp_L2,
    swvl1 AS SWVL1,
    swvl2 AS SWVL2,
    swvl1 - lag(swvl1) OVER in_order AS SWVL1_Gradient,
    swvl2 - lag(swvl2) OVER in_order AS SWVL2_Gradient,
    swvl1 - avg(swvl1) OVER cell AS SWVL1_Anomaly,
    swvl2 - avg(swvl2) OVER cell AS SWVL2_Anomaly,
    swvl1 - swvl2 AS Vertical_Moisture_Gradient,
    (swvl2 < 0.15)::BIGINT AS Deep_Drought_Flag,
    (swvl2 BETWEEN 0.2 AND 0.4)::BIGINT AS Optimal_Deep_Moisture_Flag,
    Optimal_Temp_Flag * Optimal_Deep_Moisture_Flag AS Joint_Suitability_Flag
FROM months
WINDOW cell AS (PARTITION BY lat, lon), in_order AS (PARTITION BY lat, lon ORDER BY time)
