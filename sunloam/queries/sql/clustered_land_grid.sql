SELECT valid_time, lat AS latitude, lon AS longitude, t2m, stl1, stl2, swvl1, swvl2, number,
    received_at
FROM $land_readings
