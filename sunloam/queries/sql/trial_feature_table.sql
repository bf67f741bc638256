SELECT trial_id, score, crop.*, matrix.*
FROM $placed_trials
JOIN $crops_with_depth_codes AS crop USING (crop_id)
JOIN $agro_climate_matrix_aligned AS matrix USING (time, lat, lon)
