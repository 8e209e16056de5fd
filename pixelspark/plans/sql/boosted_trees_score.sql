SELECT pixel_id, run, if(isnan(density_cd8), NULL, density_cd8) AS density_cd8, least(1, greatest(0, sum(leaf))) ** 2 AS predicted
FROM $leaves JOIN pixels USING (pixel_id)
GROUP BY ALL
