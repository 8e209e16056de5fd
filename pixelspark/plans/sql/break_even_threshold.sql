WITH curve AS (
    SELECT
        *,
        (recall - lag(recall, 1, 0) OVER downwards) * (precision + lag(precision, 1, 1) OVER downwards) / 2 AS area
    FROM $lesion_curve
    WINDOW downwards AS (ORDER BY threshold DESC)
)
SELECT n_high + n_low AS n, threshold, precision, recall, sum(area) OVER () AS pr_auc
FROM curve
ORDER BY abs(recall - precision), threshold
LIMIT 1
