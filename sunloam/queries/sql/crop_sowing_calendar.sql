WITH months AS (
    SELECT area_id, crop_id, lat, lon, tmin, tmax, topmn, topmx, month(time) AS month,
        if(gmin IS NULL, NULL, least(greatest(ceil(gmin / 30), 1), 12))::INT AS cycle_months,
        avg(Temp) AS Temp, avg(SWVL2) AS SWVL2
    FROM $crop_environment_pairs
    GROUP BY ALL
), calendar AS (
    SELECT *, (month - sowing_month + 12) % 12 < cycle_months AS in_season
    FROM months, range(1, 13) AS sowings(sowing_month)
), cells AS (
    SELECT area_id, crop_id, lat, lon, sowing_month, cycle_months,
        count(*) FILTER (in_season) AS known_months,
        bool_or(in_season AND Temp < tmin) AS cold,
        bool_or(in_season AND Temp > tmax) AS hot,
        bool_or(in_season AND SWVL2 < 0.15) AS dry,
        bool_or(in_season AND Temp NOT BETWEEN topmn AND topmx) AS strained
    FROM calendar
    GROUP BY ALL
), judged AS (
    SELECT *, known_months = cycle_months AND NOT (cold OR hot OR dry) AS viable FROM cells
)
SELECT area_id, crop_id, sowing_month::INT AS sowing_month, cycle_months, count(*) AS cell_count,
    if(cycle_months IS NULL, NULL, count(*) FILTER (cold)) AS cold_cells,
    if(cycle_months IS NULL, NULL, count(*) FILTER (hot)) AS hot_cells,
    if(cycle_months IS NULL, NULL, count(*) FILTER (dry)) AS dry_cells,
    if(cycle_months IS NULL, NULL, count(*) FILTER (viable)) AS viable_cells,
    if(cycle_months IS NULL, NULL, count(*) FILTER (viable AND NOT strained)) AS optimal_cells
FROM judged
GROUP BY area_id, crop_id, sowing_month, cycle_months
