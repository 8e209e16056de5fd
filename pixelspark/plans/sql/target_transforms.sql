WITH densities AS (SELECT pixel_id, CASE WHEN isfinite(density_cd8) THEN density_cd8 END AS d FROM pixels)
SELECT pixel_id, 'sqrt' AS transform_name, CASE WHEN d >= 0 THEN sqrt(d) END AS transformed, transformed ** 2 AS restored
FROM densities
UNION ALL
SELECT pixel_id, 'log', CASE WHEN d > -1 THEN ln(1 + d) END AS transformed, exp(transformed) - 1 FROM densities
UNION ALL
SELECT pixel_id, 'none', d, d FROM densities
