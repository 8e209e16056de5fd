SELECT
    pixel_id,
    batch,
    x,
    y,
    if(isnan(density_cd8), NULL, density_cd8) AS density_cd8,
    lesion,
    if(isnan(predicted), NULL, predicted) AS predicted,
    if(isnan(logit), NULL, logit) AS logit,
    $truth AS truth,
    coalesce(if(isnan(logit), NULL, logit) > 0.5, false)::INT AS decision
FROM scored_pixels
WHERE NOT defects
