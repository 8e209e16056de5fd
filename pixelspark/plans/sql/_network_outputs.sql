(
    WITH usable AS MATERIALIZED (SELECT * FROM $features WHERE finite),
    first_layer AS (
        SELECT pixel_id, list(greatest(0, bias + list_dot_product(weights, features)) ORDER BY unit) AS hidden
        FROM usable, network WHERE layer = 0 GROUP BY pixel_id
    ),
    second_layer AS (
        SELECT pixel_id, list(greatest(0, bias + list_dot_product(weights, hidden)) ORDER BY unit) AS hidden
        FROM first_layer, network WHERE layer = 1 GROUP BY pixel_id
    ),
    third_layer AS (
        SELECT pixel_id, list(bias + list_dot_product(weights, hidden) ORDER BY unit) AS hidden
        FROM second_layer, network WHERE layer = 2 GROUP BY pixel_id
    )
    SELECT pixels.*, bias + list_dot_product(weights, hidden) AS output
    FROM third_layer JOIN pixels USING (pixel_id), network
    WHERE layer = 3 AND NOT defects AND run IN $roster
)
