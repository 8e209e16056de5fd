SELECT
    pixel_id,
    run AS batch,
    row_number() OVER (ORDER BY pixel_id) - 1 AS row_index,
    row_number() OVER (PARTITION BY run ORDER BY pixel_id) - 1 AS slide_index,
    if(isnan(density_cd8), NULL, density_cd8) AS density_cd8
FROM pixels JOIN (SELECT pixel_id, intensities FROM spectra) USING (pixel_id)
WHERE $is_included AND len([v FOR v IN intensities IF NOT isnan(v)]) = len(intensities)
