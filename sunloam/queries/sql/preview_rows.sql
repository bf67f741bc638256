SELECT (row_number() OVER (ORDER BY time, lat, lon))::INT AS row_no, *
FROM $solar_features_full_extent
QUALIFY row_no <= 5
