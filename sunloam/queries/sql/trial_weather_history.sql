WITH trials AS (
    SELECT DISTINCT trial_id, observed_at, lat, lon FROM crop_trials
), winners AS (
    SELECT trial_id, valid_time, t2m - 273.15 AS celsius, swvl2
    FROM trials
    JOIN $land_readings AS reading
        ON floor((round(trials.lat * 10000) + 500) / 1000) = floor((round(reading.lat * 10000) + 500) / 1000)
        AND floor((round(trials.lon * 10000) + 500) / 1000) = floor((round(reading.lon * 10000) + 500) / 1000)
    WHERE valid_time > observed_at - INTERVAL 720 HOUR AND valid_time <= observed_at
        AND received_at <= observed_at
    QUALIFY 1 = row_number() OVER (
        PARTITION BY trial_id, valid_time, coalesce(reading.number, 0)
        ORDER BY received_at DESC, t2m DESC NULLS LAST, stl1 DESC NULLS LAST, stl2 DESC NULLS LAST,
            swvl1 DESC NULLS LAST, swvl2 DESC NULLS LAST
    )
)
SELECT trial_id, count(valid_time) AS reading_count, max(valid_time) AS last_time,
    avg(celsius) AS mean_temp, min(celsius) AS min_temp, max(celsius) AS max_temp,
    avg(swvl2) AS mean_swvl2, min(swvl2) AS min_swvl2
FROM trials
LEFT JOIN winners USING (trial_id)
GROUP BY trial_id
