WITH entries AS $catalogue_values, names AS (
    PIVOT entries ON column_name IN ('scientificname') USING first(known) GROUP BY crop_id
), codes AS (
    PIVOT entries
    ON column_name IN ('lifo', 'habi', 'lispa', 'phys', 'cat', 'plat', 'photo', 'cliz')
    USING first(code) GROUP BY crop_id
), depths AS (
    PIVOT entries ON column_name IN ('dep', 'depr') USING first(known) GROUP BY crop_id
), numbers AS (
    PIVOT entries
    ON column_name IN (
        'topmn', 'topmx', 'tmin', 'tmax', 'ropmn', 'ropmx', 'rmin', 'rmax', 'phopmn', 'phopmx',
        'phmin', 'phmax', 'latmn', 'latmx', 'altmx', 'gmin', 'gmax', 'ktmp', 'ktmpr'
    )
    USING first(believed) GROUP BY crop_id
), levels AS (
    PIVOT entries
    ON column_name IN ('liopmn', 'liopmx', 'limn', 'limx')
    USING first(light_level) GROUP BY crop_id
)
SELECT *,
    topmx - topmn AS temp_opt_range,
    tmax - tmin AS temp_abs_range,
    ropmx - ropmn AS rain_opt_range,
    rmax - rmin AS rain_abs_range,
    phopmx - phopmn AS photo_range,
    latmx - latmn AS lat_range,
    (liopmx - liopmn)::DOUBLE AS light_opt_range,
    (limx - limn)::DOUBLE AS light_abs_range,
    gmax - gmin AS growth_duration,
    (topmn + topmx) / 2 AS temp_opt_center,
    (ropmn + ropmx) / 2 AS rain_opt_center,
    (phopmn + phopmx) / 2 AS photo_center,
    (liopmn + liopmx) / 2 AS light_center
FROM names
JOIN codes USING (crop_id)
JOIN depths USING (crop_id)
JOIN numbers USING (crop_id)
JOIN levels USING (crop_id)
WHERE COLUMNS(['topmn', 'topmx', 'tmin', 'tmax', 'liopmn', 'liopmx', 'limn', 'limx']) IS NOT NULL
