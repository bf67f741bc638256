SELECT time, lat, lon, Temp,
    count(*) FILTER (Temp BETWEEN topmn AND topmx) AS optimal_crops,
    count(*) FILTER (Temp BETWEEN tmin AND tmax) AS tolerable_crops
FROM $climate_monthly_features
LEFT JOIN $crop_features ON true
GROUP BY ALL
