SELECT
    pixel_id,
    pixels.run AS batch,
    if(isnan(x), NULL, x) AS x,
    if(isnan(y), NULL, y) AS y,
    if(isnan(density_cd8), NULL, density_cd8) AS density_cd8,
    [if(isnan(v), NULL, v) FOR v IN intensities] AS intensities
FROM pixels JOIN spectra USING (pixel_id)
