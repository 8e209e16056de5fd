WITH slides AS (
    SELECT
        run,
        (SELECT count(*) FROM pixels WHERE pixels.run = named.run) AS n_pixels,
        run IN (SELECT run FROM slide_folders) AS has_folder,
        NOT $is_included AS is_excluded
    FROM (SELECT run FROM pixels UNION SELECT run FROM slide_folders UNION SELECT run FROM excluded_slides) named
    WHERE run IS NOT NULL
)
SELECT * FROM slides
LEFT JOIN (SELECT run, row_number() OVER (ORDER BY run)::INT AS scoring_order FROM $roster) USING (run)
