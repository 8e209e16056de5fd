WITH sums AS (
    SELECT tree, sqrt(density_cd8) - sum(leaf) OVER (PARTITION BY pixel_id ORDER BY tree) AS error
    FROM $leaves JOIN pixels USING (pixel_id)
    WHERE isfinite(density_cd8) AND density_cd8 BETWEEN 0 AND 1
),
errors AS (SELECT tree, sqrt(avg(error ** 2)) AS rmse FROM sums GROUP BY tree),
best AS (SELECT *, (min({'rmse': rmse, 'tree': tree}) OVER (ORDER BY tree)).tree AS best_tree FROM errors)
SELECT *, bool_or(tree - best_tree >= 10) OVER (ORDER BY tree) AS stopped FROM best
