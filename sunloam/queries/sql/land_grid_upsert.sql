SELECT valid_time, lat AS latitude, lon AS longitude, coalesce(reading.number, 0) AS number,
    t2m, stl1, stl2, swvl1, swvl2, received_at
FROM $land_readings AS reading
QUALIFY 1 = row_number() OVER (
    PARTITION BY valid_time, lat, lon, coalesce(reading.number, 0)
    ORDER BY received_at DESC, t2m DESC NULLS LAST, stl1 DESC NULLS LAST, stl2 DESC NULLS LAST,
        swvl1 DESC NULLS LAST, swvl2 DESC NULLS LAST
)
