SELECT subset, truth, decision, count(pixel_id) AS n
FROM (SELECT subset, unnest([0, 0, 1, 1]) AS truth, unnest([0, 1, 0, 1]) AS decision FROM $subsets)
LEFT JOIN (SELECT *, (logit > 0.5)::INT AS decision FROM $scores WHERE isfinite(logit)) USING (subset, truth, decision)
GROUP BY subset, truth, decision
