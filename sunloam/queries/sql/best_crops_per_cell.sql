SELECT lat, lon,
    (row_number() OVER (
        PARTITION BY lat, lon ORDER BY count(*) DESC, temp_abs_range DESC, crop_id
    ))::INT AS crop_rank,
    crop_id,
    count(*) AS good_months
FROM $climate_monthly_features
JOIN $crop_features ON Temp BETWEEN topmn AND topmx
WHERE Deep_Drought_Flag = 0
GROUP BY lat, lon, crop_id, temp_abs_range
QUALIFY crop_rank <= 3
