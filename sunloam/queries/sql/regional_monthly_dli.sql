SELECT time, avg(DLI) AS mean_dli, count(DLI) AS observed_cells
FROM $daily_light_integral
GROUP BY time
