SELECT column_name, code, known AS category,
    count(*) AS crop_count,
    count(*) FILTER (crop_id NOT IN (SELECT crop_id FROM $crop_rejects)) AS kept_count
FROM $catalogue_values
WHERE column_name IN ('lifo', 'habi', 'lispa', 'phys', 'cat', 'plat', 'photo', 'cliz')
GROUP BY ALL
