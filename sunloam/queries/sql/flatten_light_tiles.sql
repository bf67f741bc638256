WITH stamped AS (
    SELECT DISTINCT ON (tile_id) *,
        regexp_extract(
            time_units,
            '\A(days|hours|minutes|seconds) since (\d{4}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?)\z',
            ['unit', 'origin']
        ) AS stamp
    FROM light_tiles
), tiles AS (
    SELECT *,
        try(stamp.origin::TIMESTAMP + to_seconds(
            time_value * MAP {'days': 86400, 'hours': 3600, 'minutes': 60, 'seconds': 1}[stamp.unit]
        )) AS time
    FROM stamped
), elements AS (
    SELECT tile_id, time, lats, lons, packing,
        unnest(packed) AS element, unnest(range(len(packed))) AS place
    FROM tiles
    WHERE time IS NOT NULL AND len(packed) = len(lats) * len(lons)
)
SELECT tile_id, time,
    lats[place // len(lons) + 1] AS lat,
    lons[place % len(lons) + 1] AS lon,
    nullif(element, packing.fill_value) * coalesce(packing.scale_factor, 1)
        + coalesce(packing.add_offset, 0) AS par
FROM elements
