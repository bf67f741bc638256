SELECT time, lat, lon, if(isnan(par), NULL, par) AS par, 'grid' AS source FROM light_grid
UNION ALL
SELECT time, lat, lon, par, 'tiles' FROM $flatten_light_tiles
