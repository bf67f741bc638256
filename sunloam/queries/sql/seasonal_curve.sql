WITH months AS (
    SELECT
        mean_dli - lag(mean_dli) OVER (ORDER BY time) AS change,
        mean_dli > avg(mean_dli) OVER () AS in_season
    FROM $regional_monthly_dli
)
SELECT
    max(change) AS fastest_increase,
    min(change) AS fastest_decline,
    count(*) FILTER (in_season) AS season_months
FROM months
