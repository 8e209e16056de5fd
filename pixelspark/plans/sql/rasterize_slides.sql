SELECT
    run,
    y,
    x,
    pixel_id,
    channels,
    CASE WHEN pixel_id IS NULL THEN 0 WHEN isfinite(density_cd8) AND density_cd8 >= 0 THEN sqrt(density_cd8) END AS target
FROM $raster
