WITH cells AS (
    SELECT batch, y, x, arg_max(predicted - density_cd8, pixel_id) AS e
    FROM scored_pixels
    WHERE NOT defects AND isfinite(predicted) AND isfinite(density_cd8) AND batch IS NOT NULL AND x >= 0 AND y >= 0
    GROUP BY ALL
),
centred AS (SELECT *, e - avg(e) OVER (PARTITION BY batch) AS z FROM cells)
SELECT
    cell.batch,
    count(*) AS n_cells,
    count(above.z) + count(beside.z) AS n_pairs,
    avg(cell.e) AS mean_error,
    CASE WHEN n_pairs > 0 AND min(cell.e) < max(cell.e) THEN
        n_cells / n_pairs * sum(cell.z * (coalesce(above.z, 0) + coalesce(beside.z, 0))) / sum(cell.z * cell.z)
    END AS morans_i
FROM centred AS cell
LEFT JOIN centred AS above ON above.batch = cell.batch AND above.y = cell.y - 1 AND above.x = cell.x
LEFT JOIN centred AS beside ON beside.batch = cell.batch AND beside.y = cell.y AND beside.x = cell.x - 1
GROUP BY cell.batch
