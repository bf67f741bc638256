SELECT
    avg(DLI) FILTER (step = 0) AS january_mean_dli,
    avg(DLI) FILTER (step = 6) AS july_mean_dli
FROM $nth_time_step
