SELECT last_day(valid_time)::TIMESTAMP AS time, lat, lon,
    avg(t2m) AS t2m,
    avg(stl1) AS stl1,
    avg(stl2) AS stl2,
    avg(swvl1) AS swvl1,
    avg(swvl2) AS swvl2,
    count(*) AS row_count
FROM $land_readings
GROUP BY ALL
