SELECT
    run,
    count(DISTINCT pixel_id) AS n_rows,
    count(*) FILTER (missing) AS missing_cells,
    count(DISTINCT pixel_id) FILTER (missing) AS incomplete_rows,
    count(DISTINCT channel) FILTER (missing)::INT AS affected_channels
FROM (SELECT *, value IS NULL OR isnan(value) AS missing FROM $entries)
GROUP BY run
