SELECT lat,
    avg(hours) AS mean_hours,
    max(hours) AS max_hours,
    min(hours) AS min_hours,
    first(time ORDER BY hours DESC, time) AS peak_time
FROM (SELECT DISTINCT lat, time, hours FROM $light_cells_with_day_length)
GROUP BY lat
