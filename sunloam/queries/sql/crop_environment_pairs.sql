SELECT area_id, crop.*, matrix.*
FROM (SELECT DISTINCT area_id, crop_id FROM area_crops)
JOIN planning_areas USING (area_id)
JOIN $crops_with_depth_codes AS crop USING (crop_id)
JOIN $agro_climate_matrix_aligned AS matrix
    ON lat BETWEEN lat_min AND lat_max AND lon BETWEEN lon_min AND lon_max
