(
    WITH RECURSIVE scaled AS (
        SELECT pixel_id, channel, if(isnan(value), NULL, value) / weights[channel + 1] AS value
        FROM $entries, model_weights
        WHERE model = 'tree_scaler' AND channel NOT IN (SELECT channel FROM $contaminated)
    ),
    walk AS (
        SELECT pixel_id, tree, node
        FROM (SELECT pixel_id FROM pixels SEMI JOIN spectra USING (pixel_id) WHERE $is_included), tree_nodes
        WHERE node = 0
        UNION ALL
        SELECT
            pixel_id,
            tree,
            CASE WHEN value IS NULL THEN missing_node WHEN value < threshold THEN below_node ELSE other_node END
        FROM walk JOIN tree_nodes USING (tree, node) LEFT JOIN scaled USING (pixel_id, channel)
        WHERE leaf IS NULL
    )
    SELECT pixel_id, tree, coalesce(sum(leaf), 0) AS leaf FROM walk JOIN tree_nodes USING (tree, node) GROUP BY ALL
)
