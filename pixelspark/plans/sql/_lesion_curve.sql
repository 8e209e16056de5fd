(
    SELECT *, tp / (tp + fp) AS precision, if(n_high = 0, 1, tp / n_high) AS recall
    FROM $operating_points
    WHERE subset = 'lesion'
)
