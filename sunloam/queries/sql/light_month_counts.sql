SELECT lat, lon,
    count(*) FILTER (DLI >= 12) AS months_low,
    count(*) FILTER (DLI >= 20) AS months_mid,
    count(*) FILTER (DLI >= 30) AS months_high
FROM $daily_light_integral
GROUP BY ALL
