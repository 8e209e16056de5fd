WITH pairs AS (SELECT * FROM $scores WHERE isfinite(density_cd8) AND isfinite(predicted)),
scaled AS (
    SELECT subset, 'density' AS scale, density_cd8 AS measured, predicted FROM pairs
    UNION ALL
    SELECT subset, 'sqrt', sqrt(density_cd8), sqrt(predicted) FROM pairs WHERE density_cd8 >= 0 AND predicted >= 0
)
SELECT
    subset,
    scale,
    count(measured) AS n,
    avg((measured - predicted) ** 2) AS mse,
    sqrt(mse) AS rmse,
    CASE WHEN min(measured) < max(measured) THEN 1 - mse / var_pop(measured) END AS r2
FROM (SELECT subset, unnest(['density', 'sqrt']) AS scale FROM $subsets) LEFT JOIN scaled USING (subset, scale)
GROUP BY subset, scale
