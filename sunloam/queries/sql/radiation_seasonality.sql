SELECT
    strftime(first(time ORDER BY mean_dli DESC, time), '%Y-%m') AS brightest_month,
    strftime(first(time ORDER BY mean_dli, time), '%Y-%m') AS darkest_month,
    max(mean_dli) - min(mean_dli) AS dli_range
FROM $regional_monthly_dli
WHERE mean_dli IS NOT NULL
