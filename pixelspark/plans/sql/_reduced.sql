(
    WITH logged AS (
        SELECT pixel_id, run, list(ln(1 + value / scale) ORDER BY channel) AS vector
        FROM $entries JOIN scalers USING (run, channel)
        WHERE isfinite(value) AND value / scale > -1
        GROUP BY pixel_id, run
        HAVING count(*) = 160
    ),
    projected AS (
        SELECT pixel_id, run, list(bias + list_dot_product(weights, vector) ORDER BY unit) AS vector
        FROM logged, model_weights WHERE model = 'reduction' AND layer = 0 GROUP BY pixel_id, run
    )
    SELECT pixel_id, run, list(bias + list_dot_product(weights, vector) ORDER BY unit) AS components
    FROM projected, model_weights WHERE model = 'reduction' AND layer = 1 GROUP BY pixel_id, run
)
