WITH dry AS (
    SELECT *,
        date_diff('month', lag(time) OVER (PARTITION BY lat, lon ORDER BY time), time)
            IS DISTINCT FROM 1 AS starts
    FROM $land_monthly_means
    WHERE swvl2 < 0.15
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY lat, lon ORDER BY time) AS spell FROM dry
)
SELECT lat, lon,
    min(time) AS first_time,
    max(time) AS last_time,
    count(*) AS month_count,
    min(swvl2) AS min_swvl2
FROM numbered
GROUP BY lat, lon, spell
