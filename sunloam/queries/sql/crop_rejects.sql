SELECT crop_id, column_name, raw_value,
    CASE
        WHEN known IS NULL THEN 'missing'
        WHEN column_name LIKE 'li%' THEN 'unknown_light_class'
        WHEN number IS NULL THEN 'not_a_number'
        ELSE 'out_of_range'
    END AS reason
FROM $catalogue_values
WHERE column_name IN ('topmn', 'topmx', 'tmin', 'tmax') AND believed IS NULL
    OR column_name IN ('liopmn', 'liopmx', 'limn', 'limx') AND light_level IS NULL
