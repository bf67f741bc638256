WITH lines AS (
    SELECT axis, line, (row_number() OVER (PARTITION BY axis ORDER BY line) - 1) // 2 AS pair
    FROM (SELECT 'lat' AS axis, lat AS line FROM light_grid UNION SELECT 'lon', lon FROM light_grid)
), paired AS (
    SELECT axis, line, sum(line) OVER (PARTITION BY axis, pair) / 2 AS centre
    FROM lines
    QUALIFY count(*) OVER (PARTITION BY axis, pair) = 2
), observed AS (
    SELECT time, y.centre AS lat, x.centre AS lon, avg(par) AS par, count(*) AS value_count
    FROM light_grid AS pixel
    JOIN paired AS y ON y.axis = 'lat' AND y.line = pixel.lat
    JOIN paired AS x ON x.axis = 'lon' AND x.line = pixel.lon
    WHERE NOT isnan(par)
    GROUP BY ALL
)
SELECT time, lat, lon, par, coalesce(value_count, 0) AS value_count
FROM (SELECT DISTINCT time FROM light_grid)
CROSS JOIN (SELECT DISTINCT centre AS lat FROM paired WHERE axis = 'lat')
CROSS JOIN (SELECT DISTINCT centre AS lon FROM paired WHERE axis = 'lon')
LEFT JOIN observed USING (time, lat, lon)
