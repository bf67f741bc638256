SELECT valid_time, latitude AS lat, longitude AS lon, number, received_at,
    if(isnan(t2m), NULL, t2m) AS t2m,
    if(isnan(stl1), NULL, stl1) AS stl1,
    if(isnan(stl2), NULL, stl2) AS stl2,
    if(isnan(swvl1), NULL, swvl1) AS swvl1,
    if(isnan(swvl2), NULL, swvl2) AS swvl2
FROM land_grid
