WITH probabilities AS (
    SELECT subset, truth, exp(least(logit, 0)) / (1 + exp(-abs(logit))) AS probability FROM $scores WHERE isfinite(logit)
)
SELECT
    subset,
    least(floor(probability * 15), 14)::INT AS bin,
    count(*) AS n,
    avg(probability) AS mean_probability,
    avg(truth) AS high_share
FROM probabilities
GROUP BY ALL
