(
    SELECT
        subset,
        logit AS threshold,
        sum(sum(truth)) OVER downwards::BIGINT AS tp,
        sum(sum(1 - truth)) OVER downwards::BIGINT AS fp,
        sum(sum(truth)) OVER (PARTITION BY subset)::BIGINT AS n_high,
        sum(sum(1 - truth)) OVER (PARTITION BY subset)::BIGINT AS n_low
    FROM $scores
    WHERE isfinite(logit)
    GROUP BY subset, logit
    WINDOW downwards AS (PARTITION BY subset ORDER BY logit DESC)
)
