WITH stored AS (
    SELECT time, lat, lon, avg(par) FILTER (NOT isnan(par)) AS par, count(*) AS row_count
    FROM light_grid
    GROUP BY ALL
)
SELECT time, lat, lon, par, coalesce(row_count, 0) AS row_count
FROM (SELECT DISTINCT time FROM light_grid)
CROSS JOIN (SELECT DISTINCT lat FROM light_grid)
CROSS JOIN (SELECT DISTINCT lon FROM light_grid)
LEFT JOIN stored USING (time, lat, lon)
