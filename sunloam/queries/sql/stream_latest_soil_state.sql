SELECT lat, lon, valid_time, swvl2,
    swvl2 < 0.15 AS in_drought,
    max(valid_time) FILTER (swvl2 < 0.15) OVER (PARTITION BY lat, lon) AS last_drought_time
FROM $land_readings
WHERE swvl2 IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY lat, lon ORDER BY valid_time DESC, received_at DESC, swvl2
)
