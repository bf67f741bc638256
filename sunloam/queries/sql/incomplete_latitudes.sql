SELECT lat,
    count(lon) AS complete_cells,
    (SELECT count(DISTINCT longitude) FROM land_grid) - count(lon) AS incomplete_cells,
    count(lon) = (SELECT count(DISTINCT longitude) FROM land_grid) AS line_kept,
    count(lon) % (SELECT count(DISTINCT longitude) FROM land_grid) AS complete_cells_lost
FROM (SELECT DISTINCT latitude AS lat FROM land_grid)
LEFT JOIN $complete_cells USING (lat)
GROUP BY lat
