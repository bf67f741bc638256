WITH matrix AS $agro_climate_matrix_aligned, suitable AS (
    SELECT lat, lon, time,
        12 * year(time) + month(time)
            - row_number() OVER (PARTITION BY lat, lon ORDER BY time) AS run
    FROM matrix
    WHERE Joint_Suitability_Flag = 1 AND Suitable_Mid = 1
), longest AS (
    SELECT lat, lon,
        sum(count(*)) OVER (PARTITION BY lat, lon) AS in_all_runs,
        count(*) AS in_run,
        min(time) AS first_time,
        max(time) AS last_time
    FROM suitable
    GROUP BY lat, lon, run
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY in_run DESC, first_time) = 1
)
SELECT lat, lon,
    coalesce(in_all_runs, 0)::BIGINT AS suitable_months,
    coalesce(in_run, 0) AS window_months,
    first_time,
    last_time
FROM (SELECT DISTINCT lat, lon FROM matrix)
LEFT JOIN longest USING (lat, lon)
