WITH margins AS (
    SELECT subset, truth, if(truth = 1, logit, -logit) AS z, avg(1 - truth) OVER (PARTITION BY subset) AS low_share
    FROM $scores WHERE isfinite(logit)
),
terms AS (SELECT *, least(z, 0) - ln(1 + exp(-abs(z))) AS log_q FROM margins)
SELECT
    subset,
    count(z) AS n,
    any_value(low_share) AS alpha,
    avg(-if(truth = 1, low_share, 1 - low_share) * (1 - exp(log_q)) ** 2 * log_q) AS loss
FROM $subsets LEFT JOIN terms USING (subset)
GROUP BY subset
