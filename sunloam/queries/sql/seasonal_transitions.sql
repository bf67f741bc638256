SELECT max(Temp_Gradient) AS fastest_warming, min(Temp_Gradient) AS fastest_cooling
FROM $climate_monthly_features
