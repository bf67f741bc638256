WITH solar AS (
    SELECT time, round_even(lat * 10, 0) AS y, round_even(lon * 10, 0) AS x, count(*) AS lit
    FROM $solar_features_full_extent
    GROUP BY ALL
), climate AS (
    SELECT time + INTERVAL 1 DAY AS time,
        round_even(lat * 10, 0) AS y, round_even(lon * 10, 0) AS x, count(*) AS measured
    FROM $climate_features_full_extent
    GROUP BY ALL
), keyed AS (
    SELECT *, if(time >= '2025-01-31', lit * measured, NULL) AS pairs
    FROM solar
    FULL JOIN climate USING (time, y, x)
)
SELECT time,
    coalesce(sum(lit), 0)::BIGINT AS solar_rows,
    coalesce(sum(measured), 0)::BIGINT AS climate_rows,
    coalesce(sum(pairs), 0)::BIGINT AS joined_rows,
    coalesce(sum(lit) FILTER (pairs IS NULL), 0)::BIGINT AS unmatched_solar_rows,
    coalesce(sum(measured) FILTER (pairs IS NULL), 0)::BIGINT AS unmatched_climate_rows,
    count(*) FILTER (lit > 1) AS repeated_solar_keys
FROM keyed
GROUP BY time
