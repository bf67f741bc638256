SELECT lat, lon, GDD_Annual, SWVL2_Mean, ever_drought
FROM $climate_cell_features
JOIN $climate_month_counts USING (lat, lon)
