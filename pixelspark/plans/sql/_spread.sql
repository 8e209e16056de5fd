CASE
    WHEN min(value) FILTER (isfinite(value)) < max(value) FILTER (isfinite(value))
    THEN stddev_pop(value) FILTER (isfinite(value))
    ELSE 1
END
