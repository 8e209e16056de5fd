WITH shown AS (SELECT * FROM scored_pixels WHERE NOT defects AND batch IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL)
SELECT
    batch,
    unnest(['Original', 'Predicted']) AS panel,
    y,
    unnest([list(if(isnan(density_cd8), NULL, density_cd8) ORDER BY x), list(if(isnan(predicted), NULL, predicted) ORDER BY x)]) AS cells
FROM $heatmap_cells
GROUP BY batch, y
