SELECT
    avg(GDD_Annual) AS mean_gdd,
    min(GDD_Annual) AS min_gdd,
    max(GDD_Annual) AS max_gdd,
    avg(Active_GDD_Months) AS mean_growing_months
FROM $climate_cell_features
