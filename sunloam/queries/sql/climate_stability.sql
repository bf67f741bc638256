SELECT avg(Temp_CV) AS mean_temp_cv, avg(SWVL2_CV) AS mean_swvl2_cv FROM $climate_cell_features
