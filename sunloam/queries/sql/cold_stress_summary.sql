SELECT
    count(*) AS cell_count,
    count(*) FILTER (ever_cold) AS cold_cells,
    100 * cold_cells / nullif(cell_count, 0) AS cold_percent,
    avg(cold_months) AS mean_cold_months
FROM $climate_month_counts
