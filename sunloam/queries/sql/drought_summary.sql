SELECT
    count(*) AS cell_count,
    count(*) FILTER (ever_drought) AS drought_cells,
    100 * drought_cells / nullif(cell_count, 0) AS drought_percent,
    count(*) FILTER (Deep_Drought_Persistence = 2) AS persistent_cells,
    100 * persistent_cells / nullif(cell_count, 0) AS persistent_percent
FROM $climate_month_counts
JOIN $climate_cell_features USING (lat, lon)
