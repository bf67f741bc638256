SELECT lat, lon, variable,
    avg(value) AS mean_value,
    stddev_pop(value) AS std_value,
    std_value / nullif(mean_value + 1e-6, 0) AS cv,
    max(value) - min(value) AS amplitude
FROM $climate_monthly_features
UNPIVOT (value FOR variable IN (Temp, SoilTemp_L1, SoilTemp_L2, SWVL1, SWVL2))
GROUP BY lat, lon, variable
