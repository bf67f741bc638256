SELECT
    avg(SWVL2_Mean * 100) AS mean_percent,
    min(SWVL2_Mean * 100) AS min_percent,
    max(SWVL2_Mean * 100) AS max_percent
FROM $climate_cell_features
