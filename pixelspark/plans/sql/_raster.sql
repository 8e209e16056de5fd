(
    WITH occupied AS (
        SELECT * FROM $placed JOIN $features USING (pixel_id)
        WHERE finite
        QUALIFY pixel_id = max(pixel_id) OVER (PARTITION BY run, y, x)
    ),
    lines AS (SELECT run, unnest(range(max(y) + 1))::INT AS y, max(x) + 1 AS width FROM occupied GROUP BY run)
    SELECT run, y, x, pixel_id, coalesce(features, repeat([0::DOUBLE], 32)) AS channels, density_cd8
    FROM (SELECT run, y, unnest(range(width))::INT AS x FROM lines)
    LEFT JOIN occupied USING (run, y, x)
)
