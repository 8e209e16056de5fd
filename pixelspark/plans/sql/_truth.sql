coalesce(density_cd8 > 0.01 AND NOT isnan(density_cd8), false)::INT
