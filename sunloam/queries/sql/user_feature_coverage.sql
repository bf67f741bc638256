WITH rated AS (
    SELECT * FROM $placed_trials WHERE score BETWEEN 0 AND 1 AND lat IS NOT NULL AND lon IS NOT NULL
), monthly AS (
    SELECT DISTINCT time, lat, lon FROM rated WHERE time IS NOT NULL
), per_cell AS (
    SELECT DISTINCT lat, lon FROM rated
), matrix AS (
    SELECT time, lat, lon FROM $agro_climate_matrix_aligned
)
SELECT 'monthly_results' AS table_name,
    (SELECT count(*) FROM monthly) AS row_count,
    0::BIGINT AS keyless_rows,
    (SELECT count(*) FROM monthly ANTI JOIN matrix USING (time, lat, lon)) AS unmatched_rows,
    (SELECT count(*) FROM matrix) AS base_rows,
    (SELECT count(*) FROM matrix SEMI JOIN monthly USING (time, lat, lon)) AS filled_base_rows
UNION ALL
SELECT 'cell_results',
    (SELECT count(*) FROM per_cell),
    0,
    (SELECT count(*) FROM per_cell ANTI JOIN matrix USING (lat, lon)),
    (SELECT count(*) FROM matrix),
    (SELECT count(*) FROM matrix SEMI JOIN per_cell USING (lat, lon))
