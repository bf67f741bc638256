SELECT *,
    24 / pi() * acos(greatest(-1, least(1,
        -tan(radians(lat)) * tan(0.409 * sin(2 * pi() * dayofyear(time) / 365 - 1.39))
    ))) AS hours
FROM $coarsen_light_grid
