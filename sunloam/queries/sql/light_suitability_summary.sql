SELECT
    avg(months_low) AS mean_months_low,
    avg(months_mid) AS mean_months_mid,
    avg(months_high) AS mean_months_high,
    round_even(mean_months_low, 0)::BIGINT AS rounded_months_low,
    round_even(mean_months_mid, 0)::BIGINT AS rounded_months_mid,
    round_even(mean_months_high, 0)::BIGINT AS rounded_months_high
FROM $light_month_counts
