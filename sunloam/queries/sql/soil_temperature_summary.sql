SELECT
    (SELECT avg(SoilTemp_L2) FROM $climate_monthly_features) AS mean_soil_temp,
    (SELECT avg(SoilTemp_L2_STD) FROM $climate_cell_features) AS mean_soil_temp_std
