SELECT
    min(mean_dli) AS min_mean_dli,
    max(mean_dli) AS max_mean_dli,
    min(cv_dli) AS min_cv,
    max(cv_dli) AS max_cv
FROM $solar_map_layers
