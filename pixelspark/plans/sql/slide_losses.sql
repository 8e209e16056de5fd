SELECT batch, count(*) AS n, avg(loss) AS mean_loss, max(loss) AS worst_loss
FROM (
    SELECT batch, if(predicted < density_cd8, 0.75, 0.25) * (predicted - density_cd8) ** 2 AS loss
    FROM scored_pixels WHERE NOT defects AND isfinite(predicted) AND isfinite(density_cd8)
)
GROUP BY batch
