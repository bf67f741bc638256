WITH home AS (
    SELECT * FROM land_grid WHERE latitude BETWEEN 47 AND 55 AND longitude BETWEEN 5 AND 15
)
SELECT *
FROM (
    WITH land_grid AS (SELECT * FROM home)
    SELECT *
    FROM $climate_features_full_extent
    WHERE lat IN (SELECT lat FROM $incomplete_latitudes WHERE line_kept)
)
