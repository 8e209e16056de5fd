SELECT pixel_id, if(isnan(density_cd8), NULL, density_cd8) AS density_cd8, predicted FROM pixels JOIN $linear_outputs USING (pixel_id)
