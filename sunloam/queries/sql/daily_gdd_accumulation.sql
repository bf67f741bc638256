WITH days AS (
    SELECT lat, lon, valid_time::DATE AS valid_date,
        avg(t2m) - 273.15 AS mean_temp,
        greatest(mean_temp - 10, 0) AS gdd
    FROM $land_readings
    WHERE t2m IS NOT NULL
    GROUP BY lat, lon, valid_date
)
SELECT *, sum(gdd) OVER so_far AS gdd_to_date, count(*) OVER so_far AS days_to_date
FROM days
WINDOW so_far AS (PARTITION BY lat, lon, year(valid_date) ORDER BY valid_date)
