SELECT
    pixel_id,
    batch,
    if(isnan(x), NULL, x) AS x,
    if(isnan(y), NULL, y) AS y,
    if(isnan(density_cd8), NULL, density_cd8) AS density_cd8,
    lesion,
    predicted
FROM $regressed
