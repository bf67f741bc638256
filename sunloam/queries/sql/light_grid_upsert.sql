WITH stored AS (
    SELECT time, lat, lon, avg(if(isnan(par), NULL, par)) AS par FROM light_grid GROUP BY ALL
), winners AS (
    SELECT DISTINCT ON (time, lat, lon) time, lat, lon, par, tile_id
    FROM $flatten_light_tiles
    JOIN (SELECT DISTINCT tile_id, received_at FROM light_tiles) USING (tile_id)
    WHERE par IS NOT NULL
    ORDER BY received_at DESC, tile_id DESC
)
SELECT time, lat, lon, coalesce(winners.par, stored.par) AS par, tile_id
FROM stored
FULL JOIN winners USING (time, lat, lon)
