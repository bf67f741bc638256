SELECT time, lat, lon,
    DLI AS DLI_value,
    Daylight_hours,
    DLI - lag(DLI) OVER (PARTITION BY lat, lon ORDER BY time) AS DLI_gradient,
    coalesce(DLI > mean_dli, false)::BIGINT AS Above_Annual_Mean,
    coalesce(time = peak_time, false)::BIGINT AS Is_Peak_Month,
    coalesce(DLI >= 12, false)::BIGINT AS Suitable_Low,
    coalesce(DLI >= 20, false)::BIGINT AS Suitable_Mid,
    coalesce(DLI >= 30, false)::BIGINT AS Suitable_High,
    Daylight_hours * Suitable_Mid AS Optimal_hours,
    mean_dli AS Mean_Annual_DLI,
    amplitude AS Annual_Amplitude,
    cv_dli AS Radiation_Stability,
    regime AS Solar_Regime
FROM $daily_light_integral
JOIN $solar_map_layers USING (lat, lon)
