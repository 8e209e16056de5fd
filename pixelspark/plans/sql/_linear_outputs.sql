(
    SELECT
        pixel_id,
        finite,
        CASE WHEN finite THEN bias + list_dot_product(weights, [coalesce(f, 0) FOR f IN features]) END AS predicted
    FROM $features, model_weights
    WHERE model = 'linear'
)
