(
    SELECT pixel_id, features, list_bool_and([coalesce(isfinite(f), false) FOR f IN features]) AS finite
    FROM (SELECT pixel_id, list_value(*COLUMNS('^f[0-9]+')) AS features FROM learned_features)
)
