SELECT max(peak) AS peak_dli, count(*) FILTER (mean_dli >= 0.5 * peak) AS broad_peak_months
FROM (SELECT mean_dli, max(mean_dli) OVER () AS peak FROM $regional_monthly_dli)
