SELECT
    avg(mean_hours) AS mean_hours,
    max(max_hours) AS longest_hours,
    min(min_hours) AS shortest_hours,
    strftime(first(peak_time ORDER BY lat), '%Y-%m') AS peak_month
FROM $photoperiod_by_latitude
