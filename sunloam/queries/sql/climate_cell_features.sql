WITH months AS (
    SELECT *, lag(Deep_Drought_Flag) OVER (PARTITION BY lat, lon ORDER BY time) AS dry_before
    FROM $climate_monthly_features
)
SELECT lat, lon,
    sum(if(Temp > 10, (Temp - 10) * day(time), 0)) AS GDD_Annual,
    count(*) FILTER (Temp > 10) AS Active_GDD_Months,
    avg(SWVL2) AS SWVL2_Mean,
    stddev_pop(SWVL2) / nullif(avg(SWVL2) + 1e-6, 0) AS SWVL2_CV,
    max(Deep_Drought_Flag + dry_before)::DOUBLE AS Deep_Drought_Persistence,
    stddev_pop(Temp) AS Temp_STD,
    Temp_STD / nullif(avg(Temp) + 1e-6, 0) AS Temp_CV,
    max(Temp) - min(Temp) AS Temp_Amplitude,
    stddev_pop(SoilTemp_L1) AS SoilTemp_L1_STD,
    SoilTemp_L1_STD / nullif(avg(SoilTemp_L1) + 1e-6, 0) AS SoilTemp_L1_CV,
    stddev_pop(SoilTemp_L2) AS SoilTemp_L2_STD,
    SoilTemp_L2_STD / nullif(avg(SoilTemp_L2) + 1e-6, 0) AS SoilTemp_L2_CV
FROM months
GROUP BY lat, lon
