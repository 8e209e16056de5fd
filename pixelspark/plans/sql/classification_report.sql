WITH chosen AS (
    SELECT threshold FROM $lesion_curve WHERE n_high > 0 ORDER BY abs(recall - precision), threshold LIMIT 1
),
decided AS (
    SELECT subset, truth, (logit > threshold)::INT AS decision, unnest([0, 1]) AS class
    FROM $scores, chosen WHERE isfinite(logit)
),
classes AS (
    SELECT
        subset,
        if(class = 1, 'High', 'Low') AS line,
        coalesce(avg((truth = class)::INT) FILTER (decision = class), 0) AS precision,
        coalesce(avg((decision = class)::INT) FILTER (truth = class), 0) AS recall,
        coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
        count(*) FILTER (truth = class) AS support
    FROM decided GROUP BY subset, class
)
SELECT * FROM classes
UNION ALL
SELECT subset, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM classes GROUP BY subset
UNION ALL
SELECT
    subset,
    'weighted avg',
    weighted_avg(precision, support),
    weighted_avg(recall, support),
    weighted_avg(f1, support),
    sum(support)::BIGINT
FROM classes GROUP BY subset
UNION ALL
SELECT subset, 'accuracy', avg((truth = decision)::INT) AS share, share, share, count(*)
FROM decided WHERE class = 1 GROUP BY subset
