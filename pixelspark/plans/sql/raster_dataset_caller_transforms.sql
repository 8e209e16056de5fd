WITH cells AS (
    SELECT *, if(pixel_id IS NULL, 0, density_cd8) AS density, max(y) OVER slide AS last_y, max(x) OVER slide AS last_x
    FROM $raster WINDOW slide AS (PARTITION BY run)
),
means AS (
    SELECT run, list(mean ORDER BY i) AS means
    FROM (SELECT run, i, avg(channels[i]) AS mean FROM cells, range(1, 33) AS positions(i) GROUP BY ALL)
    GROUP BY run
)
SELECT
    run,
    (y + floor((1023 - last_y) / 2))::INT AS canvas_y,
    (last_x - x + floor((1023 - last_x) / 2))::INT AS canvas_x,
    pixel_id,
    [cells.channels[i] - means[i] FOR i IN range(1, 33)] AS channels,
    CASE WHEN density BETWEEN 0 AND 1 THEN asin(sqrt(density)) END AS target
FROM cells JOIN means USING (run)
WHERE canvas_y BETWEEN 0 AND 1023 AND canvas_x BETWEEN 0 AND 1023
