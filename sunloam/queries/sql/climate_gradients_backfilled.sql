WITH means AS $land_monthly_means, changes AS (
    SELECT this.time, this.lat, this.lon,
        this.t2m - before.t2m AS air,
        this.swvl1 - before.swvl1 AS surface,
        this.swvl2 - before.swvl2 AS deep
    FROM means AS this
    LEFT JOIN means AS before
        ON before.lat = this.lat
        AND before.lon = this.lon
        AND date_diff('month', before.time, this.time) = 1
)
SELECT time, lat, lon,
    first_value(air IGNORE NULLS) OVER onward AS Temp_Gradient,
    first_value(surface IGNORE NULLS) OVER onward AS SWVL1_Gradient,
    first_value(deep IGNORE NULLS) OVER onward AS SWVL2_Gradient,
    (air IS NULL AND Temp_Gradient IS NOT NULL)::INT
        + (surface IS NULL AND SWVL1_Gradient IS NOT NULL)::INT
        + (deep IS NULL AND SWVL2_Gradient IS NOT NULL)::INT AS filled_count
FROM changes
WINDOW onward AS (
    PARTITION BY lat, lon ORDER BY time ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)
