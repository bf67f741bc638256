WITH means AS $land_monthly_means
SELECT lat, lon
FROM means
GROUP BY ALL
HAVING count(t2m + stl1 + stl2 + swvl1 + swvl2) = (SELECT count(DISTINCT time) FROM means)
