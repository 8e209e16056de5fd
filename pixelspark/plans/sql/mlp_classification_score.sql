WITH network AS (SELECT * FROM model_weights WHERE model = 'classifier'),
scored AS (SELECT pixel_id, run AS batch, lesion, $truth AS truth, output AS logit FROM $network_outputs),
candidates AS (
    SELECT
        logit,
        avg(truth) OVER (ORDER BY logit DESC) AS precision,
        coalesce(sum(truth) OVER (ORDER BY logit DESC) / nullif(sum(truth) OVER (), 0), 1) AS recall
    FROM scored WHERE lesion
)
SELECT pixel_id, batch, truth, logit, threshold, (logit > threshold)::INT AS decision
FROM scored, (SELECT first(logit ORDER BY abs(recall - precision), logit) AS threshold FROM candidates)
