SELECT * FROM $climate_monthly_features JOIN $climate_cell_features USING (lat, lon)
