(
    SELECT pixel_id, run, trunc(y)::INT AS y, trunc(x)::INT AS x, if(isnan(density_cd8), NULL, density_cd8) AS density_cd8
    FROM pixels
    WHERE run IS NOT NULL AND isfinite(pixels.x) AND isfinite(pixels.y) AND pixels.x >= 0 AND pixels.y >= 0
)
