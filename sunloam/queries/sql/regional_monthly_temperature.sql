SELECT time, avg(Temp) AS mean_temp, count(*) AS cell_count
FROM $climate_monthly_features
GROUP BY time
