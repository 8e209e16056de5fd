SELECT
    channel::INT AS channel,
    (row_number() OVER (ORDER BY channel) - 1)::INT AS feature_index,
    count(*) FILTER (isfinite(value)) AS n_values,
    $spread AS scale
FROM (SELECT channel FROM peak_masses ANTI JOIN $contaminated USING (channel))
LEFT JOIN (SELECT * FROM $entries WHERE $is_included) USING (channel)
GROUP BY channel
