WITH texts AS (
    SELECT crop_id, column_name, raw_value,
        if(raw_value IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
            '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ), NULL, raw_value) AS known
    FROM crop_catalogue
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE crop_id)))
)
SELECT *,
    CASE
        WHEN regexp_full_match(known, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(trim(known) AS DOUBLE))
        THEN try_cast(trim(known) AS DOUBLE)
    END AS number,
    CASE
        WHEN column_name IN ('latmn', 'latmx') AND abs(number) > 90 THEN NULL
        WHEN column_name = 'tmin' AND number < -50 THEN NULL
        WHEN column_name = 'tmax' AND number > 60 THEN NULL
        ELSE number
    END AS believed,
    list_position(
        ['heavy shade', 'light shade', 'cloudy skies', 'very bright', 'clear skies'], known
    )::INT AS light_level,
    if(known IS NULL, -1,
        dense_rank() OVER (PARTITION BY column_name ORDER BY known NULLS LAST) - 1
    )::INT AS code
FROM texts
