SELECT lat, lon,
    count(*) FILTER (Temp > 10) AS growing_months,
    count(*) FILTER (Temp > 35) AS heat_months,
    count(*) FILTER (Temp < 5) AS cold_months,
    count(*) FILTER (SWVL2 BETWEEN 0.2 AND 0.4) AS optimal_moisture_months,
    heat_months > 0 AS ever_heat,
    cold_months > 0 AS ever_cold,
    bool_or(SWVL2 < 0.15) AS ever_drought
FROM $climate_monthly_features
GROUP BY lat, lon
