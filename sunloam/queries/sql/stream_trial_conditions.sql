SELECT trial_id, trial.crop_id, score, Temp, DLI_value, SWVL2,
    Temp BETWEEN topmn AND topmx AS temp_optimal
FROM $placed_trials AS trial
LEFT JOIN $agro_climate_matrix_aligned USING (time, lat, lon)
LEFT JOIN $crop_features USING (crop_id)
