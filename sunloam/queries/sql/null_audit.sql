WITH matrix AS $agro_climate_matrix_aligned, missing AS (
    SELECT count(*) - count(COLUMNS(*)) FROM matrix
)
SELECT column_name, null_count,
    (sum(null_count) OVER ())::BIGINT AS total_null_count,
    (SELECT count(*) FROM matrix) AS row_count
FROM missing
UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
