WITH cells AS (
    SELECT lat, lon, GDD_Annual, Active_GDD_Months, SWVL2_Mean, Mean_Annual_DLI,
        bool_or(Heat_Stress = 1) AS hot,
        bool_or(Cold_Stress = 1) AS cold,
        bool_or(Deep_Drought_Flag = 1) AS dry
    FROM $agro_climate_matrix_aligned
    GROUP BY ALL
)
SELECT area_id,
    count(lat) AS cell_count,
    avg(GDD_Annual) AS mean_gdd,
    avg(Active_GDD_Months) AS mean_growing_months,
    avg(SWVL2_Mean) AS mean_swvl2,
    avg(Mean_Annual_DLI) AS mean_dli,
    count(*) FILTER (hot) AS heat_cells,
    count(*) FILTER (cold) AS cold_cells,
    count(*) FILTER (dry) AS drought_cells
FROM planning_areas
LEFT JOIN cells ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
GROUP BY area_id
