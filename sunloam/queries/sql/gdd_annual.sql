SELECT lat, lon,
    sum(if(t2m - 273.15 > 10, (t2m - 273.15 - 10) * day(time), 0)) AS GDD_Annual,
    count(t2m) AS observed_months
FROM $land_monthly_means
GROUP BY ALL
