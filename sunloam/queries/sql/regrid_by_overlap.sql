-- Lengths are in fortieths of a degree, in which all edges are whole numbers.
WITH sources AS (
    SELECT date_trunc('month', time)::TIMESTAMP AS time, round(lat * 40) AS y, round(lon * 40) AS x,
        1 AS reach, avg(par) FILTER (NOT isnan(par)) AS par
    FROM light_grid GROUP BY ALL
    UNION ALL BY NAME
    SELECT date_trunc('month', time)::TIMESTAMP AS time, 4 * round(lat * 10) AS y,
        4 * round(lon * 10) AS x, 2 AS reach, t2m, stl1, stl2, swvl1, swvl2
    FROM $land_monthly_means
), nearby AS (
    SELECT *, 20 / cells_per_degree AS half,
        (round(y / (2 * half)) + dy) * 2 * half AS target_y,
        (round(x / (2 * half)) + dx) * 2 * half AS target_x,
        greatest(y - reach, target_y - half) AS south,
        least(y + reach, target_y + half) AS north,
        least(x + reach, target_x + half) - greatest(x - reach, target_x - half) AS span
    FROM sources, (VALUES (10), (4)) grids(cells_per_degree), range(-1, 2) a(dy), range(-1, 2) b(dx)
    WHERE coalesce(par, t2m, stl1, stl2, swvl1, swvl2) IS NOT NULL
), weighted AS (
    SELECT *, span * (sin(radians(north / 40)) - sin(radians(south / 40))) / (2 * half)
        / (sin(radians((target_y + half) / 40)) - sin(radians((target_y - half) / 40))) AS weight
    FROM nearby WHERE north > south AND span > 0
)
SELECT cells_per_degree, time, target_y / 40 + 0.0 AS lat, target_x / 40 + 0.0 AS lon,
    weighted_avg(COLUMNS('^(par|t2m|stl.|swvl.)\z'), weight) AS '\1',
    sum(weight * (COLUMNS('^(par|t2m|stl.|swvl.)\z') IS NOT NULL)::INTEGER) AS '\1_cover'
FROM weighted
GROUP BY cells_per_degree, time, target_y, target_x
