WITH shown AS (
    SELECT * FROM $scores
    WHERE subset = 'lesion' AND isfinite(logit) AND batch IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
)
SELECT
    batch,
    unnest(['Original', 'Classified']) AS panel,
    y,
    unnest([list(truth ORDER BY x), list((logit > 0.5)::INT ORDER BY x)]) AS cells
FROM $heatmap_cells
GROUP BY batch, y
