WITH per_cell AS (
    SELECT crop_id, lat, lon,
        count(*) FILTER (Temp BETWEEN topmn AND topmx) AS optimal,
        count(*) FILTER (Temp BETWEEN tmin AND tmax) AS tolerable,
        count(*) AS months
    FROM $crop_features
    LEFT JOIN $climate_monthly_features ON true
    GROUP BY ALL
)
SELECT crop_id,
    sum(optimal)::BIGINT AS optimal_cell_months,
    sum(tolerable)::BIGINT AS tolerable_cell_months,
    count(*) FILTER (optimal > 0) AS optimal_cells,
    count(*) FILTER (tolerable = months) AS year_round_cells
FROM per_cell
GROUP BY crop_id
