SELECT
    count(*) AS cell_count,
    count(*) FILTER (ever_heat) AS heat_cells,
    100 * heat_cells / nullif(cell_count, 0) AS heat_percent,
    avg(heat_months) AS mean_heat_months
FROM $climate_month_counts
