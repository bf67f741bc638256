SELECT
    avg(Temp) FILTER (step = 0) AS january_mean_temp,
    avg(Temp) FILTER (step = 6) AS july_mean_temp,
    avg(Temp) AS annual_mean_temp
FROM (SELECT Temp, dense_rank() OVER (ORDER BY time) - 1 AS step FROM $climate_monthly_features)
