WITH taps AS (
    SELECT unit, bias, tap::INT AS tap, [weights[4 * c + tap + 1] FOR c IN range(32)] AS weights
    FROM model_weights, range(4) AS taps(tap)
    WHERE model = 'unet' AND layer = 4
)
SELECT
    run,
    2 * cell.y + tap // 2 AS y,
    2 * cell.x + tap % 2 AS x,
    list(bias + list_dot_product(weights, channels) ORDER BY unit) AS channels
FROM $raster cell, taps
GROUP BY ALL
