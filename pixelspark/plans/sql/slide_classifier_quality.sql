WITH ranked AS (
    SELECT
        *,
        (rank() OVER by_logit + count(*) OVER by_logit) / 2 AS mean_rank,
        CASE WHEN truth = 1 OR logit > 0.5 THEN (truth = 1 AND logit > 0.5)::INT END AS overlap
    FROM $scores
    WHERE isfinite(logit)
    WINDOW by_logit AS (PARTITION BY subset, batch ORDER BY logit)
)
SELECT
    subset,
    batch,
    count(*) AS n,
    coalesce(avg(overlap), 0) AS iou,
    (SELECT coalesce(avg(overlap), 0) FROM ranked pooled WHERE pooled.subset = ranked.subset) AS pooled_iou,
    (sum(truth * mean_rank) - sum(truth) * (sum(truth) + 1) / 2) / nullif(sum(truth) * sum(1 - truth), 0) AS roc_auc
FROM ranked
WHERE batch IS NOT NULL
GROUP BY subset, batch
