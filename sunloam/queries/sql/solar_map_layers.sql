WITH cells AS (
    SELECT lat, lon,
        avg(DLI) AS mean_dli,
        stddev_pop(DLI) AS std_dli,
        stddev_pop(DLI) / nullif(avg(DLI), 0) AS cv_dli,
        max(DLI) - min(DLI) AS amplitude,
        first(time ORDER BY DLI DESC, time) FILTER (DLI IS NOT NULL) AS peak_time
    FROM $daily_light_integral
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN mean_dli > 20 AND cv_dli < 0.2 THEN 1
        WHEN mean_dli > 20 AND cv_dli >= 0.2 THEN 2
        WHEN mean_dli <= 12 AND cv_dli < 0.3 THEN 3
        ELSE 4
    END AS regime_code,
    ['Bright_Stable', 'Bright_Seasonal', 'Moderate_Stable', 'Low_Unstable'][regime_code] AS regime
FROM cells
