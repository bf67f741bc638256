WITH depth_codes AS (
    PIVOT $catalogue_values ON column_name IN ('dep', 'depr') USING first(code) GROUP BY crop_id
)
SELECT crop.* REPLACE (depth_codes.dep AS dep, depth_codes.depr AS depr)
FROM $crop_features AS crop
JOIN depth_codes USING (crop_id)
