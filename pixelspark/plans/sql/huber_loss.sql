WITH errors AS (
    SELECT subset, abs(sqrt(predicted) - sqrt(density_cd8)) AS d
    FROM $scores
    WHERE isfinite(density_cd8) AND isfinite(predicted) AND density_cd8 >= 0 AND predicted >= 0
)
SELECT
    subset,
    delta,
    count(d) AS n,
    avg(if(d <= delta, d * d / 2, delta * (d - delta / 2))) AS loss,
    avg((d > delta)::INT) AS outlier_share
FROM (SELECT subset, unnest([0.01, 1, 10]::DOUBLE[]) AS delta FROM $subsets) LEFT JOIN errors USING (subset)
GROUP BY subset, delta
