WITH rated AS (
    SELECT * FROM $placed_trials WHERE score BETWEEN 0 AND 1
), monthly AS (
    SELECT time, lat, lon, count(*) AS month_trials, avg(score) AS month_score
    FROM rated GROUP BY ALL
), per_cell AS (
    SELECT lat, lon, count(*) AS cell_trials, avg(score) AS cell_score,
        count(DISTINCT crop_id) AS cell_crops
    FROM rated GROUP BY ALL
)
SELECT *
FROM $agro_climate_matrix_aligned
LEFT JOIN monthly USING (time, lat, lon)
LEFT JOIN per_cell USING (lat, lon)
