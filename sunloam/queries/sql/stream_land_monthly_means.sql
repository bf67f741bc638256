SELECT * FROM $land_monthly_means
